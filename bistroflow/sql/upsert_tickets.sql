-- Each ticket at its highest version.
SELECT ticket_id, version, contact_id, location_code, source, state,
       timezone('UTC', opened_at) AS opened_at, timezone('UTC', closed_at) AS closed_at,
       total_cents, timezone('UTC', ingested_at) AS ingested_at
FROM tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
