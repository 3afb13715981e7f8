-- Perk of every current contact as of 2025-12-15, from the dishes of its visits.
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-12-15'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), v AS (
    SELECT ticket_id, contact_id, CAST(timezone('UTC', opened_at) AS DATE) AS d FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-12-15'
), l AS (
    SELECT DISTINCT ticket_id, line_no, dish_id, quantity FROM ticket_lines WHERE quantity > 0
), td AS (
    SELECT DISTINCT l.ticket_id, d.dish_name FROM l JOIN dishes d ON l.dish_id = d.dish_id
), fav AS (
    SELECT v.contact_id, td.dish_name, count(*) AS n, min(v.d) AS first_day
    FROM v JOIN td ON v.ticket_id = td.ticket_id
    GROUP BY v.contact_id, td.dish_name
    QUALIFY row_number() OVER (PARTITION BY v.contact_id ORDER BY count(*) DESC, td.dish_name COLLATE "binary" ASC) = 1
), single AS (
    SELECT contact_id, min(ticket_id) AS ticket_id FROM v GROUP BY contact_id HAVING count(*) = 1
), grp AS (
    SELECT s.contact_id FROM single s JOIN l ON l.ticket_id = s.ticket_id JOIN dishes d ON l.dish_id = d.dish_id
    WHERE d.category = 'mains' GROUP BY s.contact_id HAVING sum(l.quantity) >= 3
)
SELECT p.contact_id,
       CASE WHEN f.n >= 3 THEN 'free_toppings'
            WHEN f.n = 2 AND f.first_day > DATE '2025-06-15' THEN 'reminder'
            WHEN g.contact_id IS NOT NULL THEN 'group_treat'
            ELSE 'none' END AS perk,
       f.dish_name, coalesce(f.n, 0) AS dish_visits
FROM people p LEFT JOIN fav f ON p.contact_id = f.contact_id LEFT JOIN grp g ON p.contact_id = g.contact_id
WHERE NOT p.is_deleted
