-- Validity-dated contact versions.
WITH v AS (
    SELECT DISTINCT ON (contact_id, version) contact_id, version, updated_at, display_name, email, is_deleted
    FROM contacts
)
SELECT contact_id, version,
       timezone('UTC', updated_at) AS valid_from,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY contact_id ORDER BY version)) AS valid_to,
       (version = max(version) OVER (PARTITION BY contact_id)) AND NOT is_deleted AS is_current,
       display_name, email, is_deleted
FROM v
