-- Drafting-to-delivery funnel per campaign.
WITH latest AS (
    SELECT * FROM completions
    QUALIFY row_number() OVER (PARTITION BY campaign_id, contact_id ORDER BY requested_at DESC, attempt_id DESC) = 1
), kinds AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'error'
                   WHEN completion IS NULL THEN 'empty'
                   WHEN json_valid(completion) THEN CASE WHEN json_type(completion) = 'OBJECT' THEN 'object' ELSE 'invalid' END
                   ELSE 'invalid' END AS kind
    FROM latest
), drafted AS (
    SELECT campaign_id, count(*) AS drafted, CAST(count_if(kind IN ('object', 'empty')) AS BIGINT) AS usable
    FROM kinds GROUP BY campaign_id
), per_message AS (
    SELECT campaign_id, message_key,
           bool_or(CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'sent') AS any_sent,
           bool_or(CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END = 'logged') AS any_logged
    FROM send_attempts GROUP BY 1, 2
), delivered AS (
    SELECT campaign_id, count(*) AS messages,
           CAST(count_if(any_sent) AS BIGINT) AS sent,
           CAST(count_if(NOT any_sent AND any_logged) AS BIGINT) AS logged,
           CAST(count_if(NOT any_sent AND NOT any_logged) AS BIGINT) AS failed
    FROM per_message GROUP BY 1
)
SELECT coalesce(d.campaign_id, m.campaign_id) AS campaign_id,
       coalesce(d.drafted, 0) AS drafted, coalesce(d.usable, 0) AS usable,
       coalesce(m.messages, 0) AS messages, coalesce(m.sent, 0) AS sent,
       coalesce(m.logged, 0) AS logged, coalesce(m.failed, 0) AS failed
FROM drafted d FULL OUTER JOIN delivered m ON d.campaign_id = m.campaign_id
