-- Campaign profile of every current contact as of 2025-09-30 (lapsed after 30 days).
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), v AS (
    SELECT ticket_id, contact_id, CAST(timezone('UTC', opened_at) AS DATE) AS d FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
), stats AS (
    SELECT contact_id, count(*) AS visit_count, date_diff('day', max(d), DATE '2025-09-30') AS days_since_visit
    FROM v GROUP BY contact_id
), td AS (
    SELECT DISTINCT l.ticket_id, d.dish_name
    FROM ticket_lines l JOIN dishes d ON l.dish_id = d.dish_id
    WHERE l.quantity > 0
), fav AS (
    SELECT v.contact_id, td.dish_name, count(*) AS n
    FROM v JOIN td ON v.ticket_id = td.ticket_id
    GROUP BY v.contact_id, td.dish_name
    QUALIFY row_number() OVER (PARTITION BY v.contact_id ORDER BY count(*) DESC, td.dish_name COLLATE "binary") = 1
)
SELECT p.contact_id AS customer_id,
       p.display_name AS name,
       p.email,
       f.dish_name AS favorite_dish,
       CAST(s.days_since_visit AS INTEGER) AS days_since_visit,
       CAST(coalesce(s.visit_count, 0) AS INTEGER) AS visit_count,
       CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
            WHEN s.days_since_visit > 30 THEN 're-engagement'
            ELSE 'loyal' END AS segment
FROM people p
LEFT JOIN stats s ON p.contact_id = s.contact_id
LEFT JOIN fav f ON p.contact_id = f.contact_id
WHERE NOT p.is_deleted
