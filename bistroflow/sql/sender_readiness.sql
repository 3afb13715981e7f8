-- Readiness and fix hint of every request's sender.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
           lower(regexp_replace(coalesce(sender_email, 'hello@bistro-one.example.com'), '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender_email
    FROM send_requests
), s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, backend, sender_verified, smtp_configured FROM senders
), j AS (
    SELECT r.request_id, r.sender_email, coalesce(s.backend, 'mock') AS backend, s.sender_verified, s.smtp_configured
    FROM r LEFT JOIN s ON r.sender_email = s.sender
)
SELECT request_id, sender_email, backend,
       CASE WHEN backend = 'ses' THEN coalesce(sender_verified, false)
            WHEN backend = 'smtp' THEN coalesce(smtp_configured, false) ELSE true END AS ready,
       CASE WHEN backend = 'ses' AND sender_verified = false THEN 'Verify sender: aws ses verify-email-identity --email-address ' || sender_email
            WHEN backend = 'smtp' AND NOT coalesce(smtp_configured, false) THEN 'Set SMTP_PASSWORD environment variable' END AS fix
FROM j
