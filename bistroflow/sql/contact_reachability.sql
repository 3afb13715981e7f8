-- Usability of every current contact's address, with its messages to addresses of over 5 contacts.
WITH people AS (
    SELECT contact_id, email, lower(regexp_replace(email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS address
    FROM (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1)
    WHERE NOT is_deleted
), desks AS (
    SELECT address FROM people WHERE contains(address, '@') GROUP BY address HAVING count(*) > 5
), asked AS (
    SELECT DISTINCT campaign_id, message_key FROM send_requests
    WHERE coalesce(action, 'send_email') = 'send_email'
      AND lower(regexp_replace(to_email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN (SELECT address FROM desks)
), keys AS (
    SELECT contact_id, sha256('{"campaign_id":"' || campaign_id || '","customer_id":' || contact_id || '}') AS message_key
    FROM people, (SELECT DISTINCT campaign_id FROM asked)
), listed AS (
    SELECT contact_id, list_sort(list(DISTINCT message_key)) AS shared_messages
    FROM keys JOIN asked USING (message_key) GROUP BY contact_id
)
SELECT p.contact_id,
       CASE WHEN email IS NULL OR address = '' THEN 'missing'
            WHEN NOT contains(address, '@') THEN 'invalid'
            WHEN address IN (SELECT address FROM desks) THEN 'shared'
            ELSE 'usable' END AS status,
       coalesce(l.shared_messages, CAST([] AS VARCHAR[])) AS shared_messages
FROM people p LEFT JOIN listed l ON l.contact_id = p.contact_id
