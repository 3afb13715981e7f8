-- Each contact's segment on every day up to 2025-12-31 (lapsed after 30 days), joined to unbroken stretches.
WITH saved AS (
    SELECT DISTINCT contact_id, version, is_deleted, CAST(timezone('UTC', updated_at) AS DATE) AS day FROM contacts
), visits AS (
    SELECT contact_id, CAST(timezone('UTC', opened_at) AS DATE) AS day FROM (
        SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
    ) WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series((SELECT min(day) FROM saved), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), people AS (
    SELECT s.contact_id, d.day, arg_max(s.is_deleted, s.version) AS is_deleted
    FROM days d JOIN saved s ON s.day <= d.day GROUP BY ALL
), stats AS (
    SELECT v.contact_id, d.day, count(*) AS visits, max(v.day) AS last_visit
    FROM days d JOIN visits v ON v.day <= d.day GROUP BY ALL
), labelled AS (
    SELECT p.contact_id, p.day,
           CASE WHEN coalesce(s.visits, 0) <= 1 THEN 'new_customer'
                WHEN p.day - s.last_visit > 30 THEN 're-engagement'
                ELSE 'loyal' END AS segment
    FROM people p LEFT JOIN stats s ON s.contact_id = p.contact_id AND s.day = p.day
    WHERE NOT p.is_deleted
), numbered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY contact_id, segment ORDER BY day) AS INTEGER) AS stretch FROM labelled
)
SELECT contact_id, segment, min(day) AS valid_from, nullif(max(day), DATE '2025-12-31') AS valid_to
FROM numbered GROUP BY contact_id, segment, stretch
