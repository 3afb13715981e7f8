-- Whom a campaign on 2025-12-15 writes to: usable addresses without a message in the last 30 days.
WITH people AS (
    SELECT contact_id, email, lower(regexp_replace(email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS address
    FROM (SELECT * FROM contacts WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-12-15'
          QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1)
    WHERE NOT is_deleted
), desks AS (
    SELECT address FROM people WHERE contains(address, '@') GROUP BY address HAVING count(*) > 5
), stats AS (
    SELECT contact_id, count(*) AS visits, max(CAST(timezone('UTC', opened_at) AS DATE)) AS last_visit
    FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1)
    WHERE state = 'COMPLETED' AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-12-15'
    GROUP BY contact_id
), sent AS (
    SELECT campaign_id, message_key, attempted_at FROM send_attempts
    WHERE accepted AND backend IN ('ses', 'agentcore', 'smtp') AND CAST(timezone('UTC', attempted_at) AS DATE) <= DATE '2025-12-15'
), received AS (
    SELECT k.contact_id, max(s.attempted_at) AS last_sent_at
    FROM (SELECT contact_id, campaign_id, sha256('{"campaign_id":"' || campaign_id || '","customer_id":' || contact_id || '}') AS message_key
          FROM people, (SELECT DISTINCT campaign_id FROM sent)) k
    JOIN sent s ON s.message_key = k.message_key AND s.campaign_id = k.campaign_id
    GROUP BY k.contact_id
)
SELECT p.contact_id,
       CASE WHEN coalesce(s.visits, 0) <= 1 THEN 'new_customer'
            WHEN DATE '2025-12-15' - s.last_visit > 30 THEN 're-engagement'
            ELSE 'loyal' END AS segment,
       r.last_sent_at,
       CASE WHEN p.email IS NULL OR NOT contains(p.address, '@') OR p.address IN (SELECT address FROM desks) THEN 'unreachable'
            WHEN DATE '2025-12-15' - CAST(timezone('UTC', r.last_sent_at) AS DATE) < 30 THEN 'resting'
            ELSE 'send' END AS decision
FROM people p LEFT JOIN stats s ON s.contact_id = p.contact_id LEFT JOIN received r ON r.contact_id = p.contact_id
