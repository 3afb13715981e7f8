-- Addresses shared by more than one current contact.
WITH cur AS (
    SELECT * FROM contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), a AS (
    SELECT contact_id, lower(regexp_replace(email, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS address
    FROM cur WHERE NOT is_deleted
)
SELECT address, count(*) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM a WHERE address IS NOT NULL AND address LIKE '%@%'
GROUP BY address HAVING count(*) > 1
