-- Top 20 contacts per home location by lifetime spend among those lapsed over 60 days, as of 2025-09-30.
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), spend AS (
    SELECT contact_id, count(*) AS visit_count,
           date_diff('day', max(CAST(timezone('UTC', opened_at) AS DATE)), DATE '2025-09-30') AS days_since_visit,
           CAST(sum(total_cents) AS BIGINT) AS spend_cents
    FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
    GROUP BY contact_id
), ranked AS (
    SELECT p.home_location, s.contact_id, CAST(s.visit_count AS INTEGER) AS visit_count,
           CAST(s.days_since_visit AS INTEGER) AS days_since_visit, s.spend_cents,
           row_number() OVER (PARTITION BY p.home_location ORDER BY s.spend_cents DESC, s.contact_id) AS rank
    FROM people p JOIN spend s ON p.contact_id = s.contact_id
    WHERE NOT p.is_deleted AND s.days_since_visit > 60
)
SELECT home_location, CAST(rank AS INTEGER) AS rank, contact_id, visit_count, days_since_visit, spend_cents
FROM ranked WHERE rank <= 20
