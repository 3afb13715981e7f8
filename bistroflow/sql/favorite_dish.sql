-- Favourite dish per contact up to 2025-09-30: most visits, ties to the lowest name.
WITH latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), v AS (
    SELECT ticket_id, contact_id FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
), td AS (
    SELECT DISTINCT l.ticket_id, d.dish_name
    FROM ticket_lines l JOIN dishes d ON l.dish_id = d.dish_id
    WHERE l.quantity > 0
), counts AS (
    SELECT v.contact_id, td.dish_name, count(*) AS n
    FROM v JOIN td ON v.ticket_id = td.ticket_id
    GROUP BY v.contact_id, td.dish_name
)
SELECT contact_id, dish_name AS favorite_dish, n AS dish_visits
FROM counts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY n DESC, dish_name COLLATE "binary" ASC) = 1
