-- The reply that counts per campaign and contact, classified.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, contact_id) AS attempts
    FROM completions
    QUALIFY row_number() OVER (PARTITION BY campaign_id, contact_id ORDER BY requested_at DESC, attempt_id DESC) = 1
), kinds AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'error'
                   WHEN completion IS NULL THEN 'empty'
                   WHEN json_valid(completion) THEN CASE WHEN json_type(completion) = 'OBJECT' THEN 'object' ELSE 'invalid' END
                   ELSE 'invalid' END AS kind
    FROM latest
)
SELECT campaign_id, contact_id, attempt_id, attempts, kind, kind IN ('object', 'empty') AS usable FROM kinds
