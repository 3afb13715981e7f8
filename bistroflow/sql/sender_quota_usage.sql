-- Sends in the 24 hours up to 2025-12-02 00:00 UTC per configured sender.
WITH s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, count(*) AS n
    FROM send_attempts
    WHERE CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent'
      AND attempted_at > TIMESTAMPTZ '2025-12-01 00:00:00+00' AND attempted_at <= TIMESTAMPTZ '2025-12-02 00:00:00+00'
    GROUP BY 1
)
SELECT c.sender_email, c.backend, c.max_24_hour, c.max_send_rate,
       coalesce(s.n, 0) AS sent_last_24_hours, c.max_24_hour - coalesce(s.n, 0) AS remaining
FROM senders c LEFT JOIN s ON lower(regexp_replace(c.sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = s.sender
