-- Receipts per campaign split by status, and distinct messages.
WITH a AS (SELECT *, CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END AS status FROM send_attempts)
SELECT campaign_id, count(*) AS attempted,
       CAST(count_if(status = 'sent') AS BIGINT) AS sent,
       CAST(count_if(status = 'logged') AS BIGINT) AS logged,
       CAST(count_if(status = 'failed') AS BIGINT) AS failed,
       count(DISTINCT message_key) AS messages
FROM a GROUP BY campaign_id
