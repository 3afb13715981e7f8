-- Sent attempts per sender over 24-hour windows that start on every whole UTC hour.
WITH s AS (
    SELECT DISTINCT ON (attempt_id) attempt_id,
           lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender_email,
           date_trunc('hour', timezone('UTC', attempted_at)) AS h
    FROM send_attempts WHERE CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent'
), w AS (
    SELECT sender_email, h - to_hours(k) AS window_start
    FROM s, range(0, 24) t(k)
)
SELECT sender_email, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS sent
FROM w GROUP BY 1, 2
