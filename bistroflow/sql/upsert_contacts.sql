-- Live contacts: highest version per contact unless it is a deletion.
SELECT contact_id, version, timezone('UTC', updated_at) AS updated_at, display_name, given_name, family_name,
       email, phone, home_location
FROM (
    SELECT * FROM contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
)
WHERE NOT is_deleted
