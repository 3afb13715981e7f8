-- Inboxes receiving more than one distinct message in a campaign.
WITH r AS (
    SELECT DISTINCT ON (request_id) * FROM send_requests
    WHERE coalesce(action, 'send_email') = 'send_email' AND to_email IS NOT NULL
)
SELECT campaign_id, lower(regexp_replace(to_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS address,
       count(DISTINCT message_key) AS messages, count(*) AS requests
FROM r GROUP BY 1, 2 HAVING count(DISTINCT message_key) > 1
