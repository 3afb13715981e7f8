-- Sender status per status request, with SES sends in the 24 hours before the request.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, requested_at,
           lower(regexp_replace(coalesce(sender_email, 'hello@bistro-one.example.com'), '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender_email
    FROM send_requests WHERE action = 'get_status'
), s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, backend, sender_verified,
           smtp_configured, max_24_hour, max_send_rate FROM senders
), j AS (
    SELECT r.*, s.sender IS NOT NULL AS matched, coalesce(s.backend, 'mock') AS backend, s.sender_verified, s.smtp_configured,
           s.max_24_hour, s.max_send_rate
    FROM r LEFT JOIN s ON r.sender_email = s.sender
), sent AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, attempted_at
    FROM send_attempts WHERE CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent'
), used AS (
    SELECT j.request_id, count(sent.sender) AS n
    FROM j LEFT JOIN sent ON sent.sender = j.sender_email
     AND sent.attempted_at > j.requested_at - INTERVAL 24 HOURS AND sent.attempted_at <= j.requested_at
    GROUP BY j.request_id
)
SELECT j.request_id, j.sender_email, j.backend,
       CASE WHEN j.backend = 'ses' THEN coalesce(j.sender_verified, false)
            WHEN j.backend = 'smtp' THEN coalesce(j.smtp_configured, false) ELSE true END AS ready,
       CASE WHEN j.backend = 'ses' THEN j.sender_verified END AS sender_verified,
       CASE WHEN j.backend = 'smtp' THEN coalesce(j.smtp_configured, false) END AS smtp_configured,
       CASE WHEN j.backend = 'ses' AND j.sender_verified = false THEN 'Verify sender: aws ses verify-email-identity --email-address ' || j.sender_email
            WHEN j.backend = 'smtp' AND NOT coalesce(j.smtp_configured, false) THEN 'Set SMTP_PASSWORD environment variable' END AS fix,
       CASE WHEN j.backend = 'ses' THEN j.max_24_hour END AS max_24_hour,
       CASE WHEN j.backend = 'ses' THEN CASE WHEN j.matched THEN u.n ELSE 0 END END AS sent_last_24_hours,
       CASE WHEN j.backend = 'ses' THEN j.max_send_rate END AS max_send_rate
FROM j JOIN used u ON j.request_id = u.request_id
