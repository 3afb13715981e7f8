-- Per sender: sent attempts, busiest UTC second and seconds above the configured rate.
WITH s AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender,
           date_trunc('second', timezone('UTC', attempted_at)) AS sec
    FROM send_attempts WHERE CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent'
), per_sec AS (SELECT sender, sec, count(*) AS n FROM s GROUP BY 1, 2),
cfg AS (
    SELECT lower(regexp_replace(sender_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS sender, max_send_rate FROM senders
)
SELECT p.sender AS sender_email, CAST(sum(n) AS BIGINT) AS sent, max(n) AS peak_per_second, any_value(c.max_send_rate) AS max_send_rate,
       CASE WHEN any_value(c.max_send_rate) IS NOT NULL THEN CAST(count_if(n > c.max_send_rate) AS BIGINT) END AS seconds_over_rate
FROM per_sec p LEFT JOIN cfg c ON p.sender = c.sender
GROUP BY p.sender
