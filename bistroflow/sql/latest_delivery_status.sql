-- Current delivery state of every message from all its attempts.
WITH a AS (SELECT *, CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END AS status FROM send_attempts),
agg AS (
    SELECT message_key, count(*) AS attempts, bool_or(status = 'sent') AS ever_sent,
           min(CASE WHEN status = 'sent' THEN attempted_at END) AS first_sent_at
    FROM a GROUP BY message_key
), last AS (
    SELECT * FROM a
    QUALIFY row_number() OVER (PARTITION BY message_key ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT l.message_key, l.campaign_id, l.attempt_id, l.status AS last_status,
       timezone('UTC', l.attempted_at) AS last_attempt_at, g.attempts, g.ever_sent,
       timezone('UTC', g.first_sent_at) AS first_sent_at
FROM last l JOIN agg g ON l.message_key = g.message_key
