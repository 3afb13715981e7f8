-- Visits up to 2025-09-30 per contact: count, last visit date and days since.
WITH latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), v AS (
    SELECT contact_id, CAST(timezone('UTC', opened_at) AS DATE) AS d
    FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
)
SELECT contact_id,
       CAST(count(*) AS INTEGER) AS visit_count,
       max(d) AS last_visit,
       CAST(date_diff('day', max(d), DATE '2025-09-30') AS INTEGER) AS days_since_visit
FROM v
GROUP BY contact_id
