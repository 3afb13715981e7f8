-- Contacts per segment, lapse flag and discount of the point-of-sale campaign as of 2025-09-30.
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), stats AS (
    SELECT contact_id, count(*) AS visit_count,
           date_diff('day', max(CAST(timezone('UTC', opened_at) AS DATE)), DATE '2025-09-30') AS days
    FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
    GROUP BY contact_id
), prof AS (
    SELECT p.display_name AS name, coalesce(s.days, 0) AS days,
           CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
                WHEN s.days > 30 THEN 're-engagement' ELSE 'loyal' END AS segment
    FROM people p LEFT JOIN stats s ON p.contact_id = s.contact_id
    WHERE NOT p.is_deleted
), priced AS (
    SELECT segment, days,
           CASE segment WHEN 're-engagement' THEN 25 WHEN 'loyal' THEN 20 WHEN 'new_customer' THEN 30 ELSE 20 END AS base
    FROM prof
    WHERE name IS NULL OR regexp_matches(name, '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
)
SELECT segment, days > 60 AS lapsed,
       CAST(CASE WHEN days > 60 THEN least(base + 5, 30) ELSE base END AS INTEGER) AS discount,
       count(*) AS customers
FROM priced GROUP BY 1, 2, 3
