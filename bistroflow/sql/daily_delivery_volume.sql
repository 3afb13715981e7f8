-- Attempts and distinct messages per UTC day, backend and status.
SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, backend, CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END AS status,
       count(*) AS attempts, count(DISTINCT message_key) AS messages
FROM send_attempts GROUP BY 1, 2, 3
