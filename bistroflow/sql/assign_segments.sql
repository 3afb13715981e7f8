-- Segment of every current contact as of 2025-09-30 (lapsed after 30 days).
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), stats AS (
    SELECT contact_id, count(*) AS visit_count,
           date_diff('day', max(CAST(timezone('UTC', opened_at) AS DATE)), DATE '2025-09-30') AS days_since_visit
    FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
    GROUP BY contact_id
)
SELECT p.contact_id,
       CAST(coalesce(s.visit_count, 0) AS INTEGER) AS visit_count,
       CAST(s.days_since_visit AS INTEGER) AS days_since_visit,
       CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
            WHEN s.days_since_visit > 30 THEN 're-engagement'
            ELSE 'loyal' END AS segment
FROM people p LEFT JOIN stats s ON p.contact_id = s.contact_id
WHERE NOT p.is_deleted
