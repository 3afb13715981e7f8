-- Sender and effective backend per send request (default sender hello@bistro-one.example.com, backend mock).
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
           lower(regexp_replace(coalesce(sender_email, 'hello@bistro-one.example.com'), '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender_email
    FROM send_requests WHERE coalesce(action, 'send_email') = 'send_email'
), s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, backend, smtp_configured FROM senders
)
SELECT r.request_id, r.sender_email, coalesce(s.backend, 'mock') AS requested_backend,
       CASE WHEN coalesce(s.backend, 'mock') IN ('mock', 'ses', 'agentcore') THEN coalesce(s.backend, 'mock')
            WHEN s.backend = 'smtp' THEN CASE WHEN coalesce(s.smtp_configured, false) THEN 'smtp' ELSE 'mock' END END AS effective_backend
FROM r LEFT JOIN s ON r.sender_email = s.sender
