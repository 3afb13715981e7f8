-- Ticket rows and late rows (over 24 hours) per UTC closing day and location.
WITH r AS (
    SELECT DISTINCT ON (ticket_id, version) * FROM tickets WHERE closed_at IS NOT NULL
)
SELECT CAST(timezone('UTC', closed_at) AS DATE) AS day, location_code,
       count(*) AS ticket_rows,
       CAST(count_if(epoch_us(ingested_at) - epoch_us(closed_at) > 24 * 3600000000) AS BIGINT) AS late,
       max(epoch_us(ingested_at) - epoch_us(closed_at)) / 3600000000.0 AS max_lag_hours
FROM r GROUP BY 1, 2
