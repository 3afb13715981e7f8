-- Segment moves between 2025-03-31 and 2025-09-30 (lapsed after 30 days).
WITH latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), at_date AS (
    SELECT * FROM (VALUES (DATE '2025-03-31', 'from'), (DATE '2025-09-30', 'to')) t(as_of, side)
), people AS (
    SELECT a.side, c.contact_id, c.is_deleted
    FROM at_date a JOIN contacts c ON CAST(timezone('UTC', c.updated_at) AS DATE) <= a.as_of
    QUALIFY row_number() OVER (PARTITION BY a.side, c.contact_id ORDER BY c.version DESC) = 1
), stats AS (
    SELECT a.side, t.contact_id, count(*) AS visit_count,
           date_diff('day', max(CAST(timezone('UTC', t.opened_at) AS DATE)), max(a.as_of)) AS days
    FROM at_date a JOIN latest t ON CAST(timezone('UTC', t.opened_at) AS DATE) <= a.as_of
    WHERE t.state = 'COMPLETED' AND t.contact_id IS NOT NULL
    GROUP BY a.side, t.contact_id
), seg AS (
    SELECT p.side, p.contact_id,
           CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
                WHEN s.days > 30 THEN 're-engagement' ELSE 'loyal' END AS segment
    FROM people p LEFT JOIN stats s ON p.side = s.side AND p.contact_id = s.contact_id
    WHERE NOT p.is_deleted
), f AS (SELECT contact_id, segment FROM seg WHERE side = 'from'),
   t AS (SELECT contact_id, segment FROM seg WHERE side = 'to')
SELECT coalesce(f.segment, 'absent') AS from_segment, coalesce(t.segment, 'absent') AS to_segment, count(*) AS contacts
FROM f FULL OUTER JOIN t ON f.contact_id = t.contact_id
GROUP BY 1, 2
