-- Visit count and latest visit per contact over all completed tickets.
SELECT contact_id, CAST(count(*) AS INTEGER) AS visit_count, timezone('UTC', max(opened_at)) AS last_visit_at
FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1)
WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
GROUP BY contact_id
