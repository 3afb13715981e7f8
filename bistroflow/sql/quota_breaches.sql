-- Sent attempts that took their sender past its 24-hour quota (brute-force window count).
WITH s AS (
    SELECT attempt_id, lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, attempted_at
    FROM send_attempts WHERE CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent'
), cfg AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, max_24_hour
    FROM senders WHERE max_24_hour IS NOT NULL
), q AS (SELECT s.*, c.max_24_hour FROM s JOIN cfg c ON s.sender = c.sender),
w AS (
    SELECT a.attempt_id, a.sender, a.attempted_at, a.max_24_hour, count(*) AS sent_in_window
    FROM q a JOIN q b ON a.sender = b.sender
     AND b.attempted_at > a.attempted_at - INTERVAL 24 HOURS AND b.attempted_at <= a.attempted_at
    GROUP BY 1, 2, 3, 4
)
SELECT attempt_id, sender AS sender_email, timezone('UTC', attempted_at) AS attempted_at, sent_in_window, max_24_hour
FROM w WHERE sent_in_window > max_24_hour
