-- Requested messages with no recorded attempt.
WITH r AS (
    SELECT DISTINCT ON (request_id) * FROM send_requests
    WHERE coalesce(action, 'send_email') = 'send_email'
      AND to_email IS NOT NULL AND customer_name IS NOT NULL AND subject IS NOT NULL AND body IS NOT NULL
), p AS (
    SELECT * FROM r WHERE message_key NOT IN (SELECT message_key FROM send_attempts)
), first AS (
    SELECT message_key, campaign_id, requested_at FROM p
    QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY requested_at, request_id) = 1
)
SELECT f.message_key, f.campaign_id, timezone('UTC', f.requested_at) AS first_requested_at, c.requests
FROM first f JOIN (SELECT message_key, count(*) AS requests FROM p GROUP BY 1) c ON f.message_key = c.message_key
