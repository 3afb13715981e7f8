-- Top five dish names per segment as of 2025-09-30.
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
    SELECT contact_id, count(*) AS visit_count, date_diff('day', max(d), DATE '2025-09-30') AS days
    FROM v GROUP BY contact_id
), seg AS (
    SELECT p.contact_id,
           CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
                WHEN s.days > 30 THEN 're-engagement' ELSE 'loyal' END AS segment
    FROM people p LEFT JOIN stats s ON p.contact_id = s.contact_id
    WHERE NOT p.is_deleted
), td AS (
    SELECT DISTINCT l.ticket_id, d.dish_name
    FROM ticket_lines l JOIN dishes d ON l.dish_id = d.dish_id WHERE l.quantity > 0
), counts AS (
    SELECT seg.segment, td.dish_name, count(*) AS visits
    FROM v JOIN seg ON v.contact_id = seg.contact_id JOIN td ON v.ticket_id = td.ticket_id
    GROUP BY seg.segment, td.dish_name
)
SELECT segment, CAST(rank AS INTEGER) AS rank, dish_name, visits FROM (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY visits DESC, dish_name COLLATE "binary") AS rank
    FROM counts
) WHERE rank <= 5
