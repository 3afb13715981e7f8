-- Runs of at least three failed attempts of a sender without a sent one in between.
WITH a AS (
    SELECT attempt_id, message_key, attempted_at, lower(trim(sender_email, E' \t\n\r\f\v')) AS sender_email,
           CASE WHEN backend = 'mock' OR (backend = 'smtp' AND accepted IS NULL) THEN 'logged'
                WHEN backend IN ('ses', 'agentcore', 'smtp') AND accepted THEN 'sent' ELSE 'failed' END AS status
    FROM send_attempts
), ordered AS (
    SELECT *, count(*) FILTER (status = 'sent') OVER w AS run,
           min(CASE WHEN status = 'sent' THEN attempted_at END) OVER (
               PARTITION BY sender_email ORDER BY attempted_at, attempt_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at
    FROM a WHERE status <> 'logged'
    WINDOW w AS (PARTITION BY sender_email ORDER BY attempted_at, attempt_id ROWS UNBOUNDED PRECEDING)
)
SELECT arg_min(attempt_id, (attempted_at, attempt_id)) AS first_attempt_id, sender_email,
       timezone('UTC', min(attempted_at)) AS started_at, timezone('UTC', min(ended_at)) AS ended_at,
       count(*) AS failures, count(DISTINCT message_key) AS messages,
       count(DISTINCT message_key) FILTER (message_key NOT IN (SELECT message_key FROM a WHERE status = 'sent')) AS unsent
FROM ordered WHERE status = 'failed'
GROUP BY sender_email, run
HAVING count(*) >= 3
