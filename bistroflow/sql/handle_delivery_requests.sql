-- Outcome of every distinct request of one batch run against an empty receipts table.
WITH r AS (
    SELECT DISTINCT ON (request_id) *, coalesce(action, 'send_email') AS act,
           lower(regexp_replace(coalesce(sender_email, 'hello@bistro-one.example.com'), '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender
    FROM send_requests
), routed AS (
    SELECT *, CASE WHEN act = 'send_email' AND to_email IS NOT NULL AND customer_name IS NOT NULL
                        AND subject IS NOT NULL AND body IS NOT NULL THEN 'send'
                   WHEN act = 'send_email' THEN 'rejected'
                   WHEN act = 'get_status' THEN 'status' ELSE 'unknown' END AS route
    FROM r
), firsts AS (
    SELECT request_id FROM routed WHERE route = 'send'
    QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY requested_at, request_id) = 1
), s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender_key, backend, sender_verified, smtp_configured FROM senders
)
SELECT x.request_id, x.message_key,
       CASE x.route WHEN 'send' THEN CASE WHEN f.request_id IS NOT NULL THEN 'logged' ELSE 'duplicate' END
                    WHEN 'rejected' THEN 'rejected' WHEN 'status' THEN 'status' ELSE 'unknown_action' END AS outcome,
       CASE WHEN x.route = 'send' AND f.request_id IS NOT NULL THEN true
            WHEN x.route IN ('rejected', 'unknown') THEN false END AS success,
       CASE WHEN x.route = 'send' AND f.request_id IS NOT NULL THEN 'Email logged for ' || x.customer_name || ' (not sent)'
            WHEN x.route = 'unknown' THEN 'Unknown action: ' || x.action END AS message,
       CASE WHEN x.route = 'status' THEN
            CASE WHEN coalesce(s.backend, 'mock') = 'ses' THEN coalesce(s.sender_verified, false)
                 WHEN coalesce(s.backend, 'mock') = 'smtp' THEN coalesce(s.smtp_configured, false) ELSE true END END AS ready
FROM routed x
LEFT JOIN firsts f ON x.request_id = f.request_id
LEFT JOIN s ON x.sender = s.sender_key
