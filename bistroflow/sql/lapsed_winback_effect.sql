-- Visits in the 720 hours after the win-back campaign's message, or its start for contacts without one.
WITH saved AS (
    SELECT DISTINCT contact_id, version, is_deleted, CAST(timezone('UTC', updated_at) AS DATE) AS day FROM contacts
), visits AS (
    SELECT contact_id, opened_at, CAST(timezone('UTC', opened_at) AS DATE) AS day FROM (
        SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
    ) WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
), sent AS (
    SELECT * FROM send_attempts WHERE accepted AND backend IN ('ses', 'agentcore', 'smtp')
), starts AS (
    SELECT k.contact_id, min(s.attempted_at) IS NOT NULL AS messaged,
           coalesce(min(s.attempted_at), (SELECT min(attempted_at) FROM sent WHERE campaign_id = 'cmp-2025-02-winter-return')) AS start
    FROM (SELECT DISTINCT contact_id, sha256('{"campaign_id":"cmp-2025-02-winter-return","customer_id":' || contact_id || '}') AS message_key
          FROM contacts) k
    LEFT JOIN sent s ON s.message_key = k.message_key
    GROUP BY k.contact_id
), due AS (
    SELECT *, CAST(timezone('UTC', start) AS DATE) - 1 AS day FROM starts
    WHERE start + INTERVAL 720 HOUR <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
), people AS (
    SELECT d.contact_id, any_value(d.messaged) AS messaged, any_value(d.start) AS start, any_value(d.day) AS day
    FROM due d JOIN saved s ON s.contact_id = d.contact_id AND s.day <= d.day
    GROUP BY d.contact_id HAVING NOT arg_max(s.is_deleted, s.version)
), labelled AS (
    SELECT p.contact_id, any_value(p.messaged) AS messaged,
           CASE WHEN count(v.day) FILTER (v.day <= p.day) <= 1 THEN 'new_customer'
                WHEN any_value(p.day) - max(v.day) FILTER (v.day <= p.day) > 30 THEN 're-engagement'
                ELSE 'loyal' END AS segment,
           count(v.day) FILTER (v.opened_at > p.start AND v.opened_at <= p.start + INTERVAL 720 HOUR) AS visits
    FROM people p LEFT JOIN visits v ON v.contact_id = p.contact_id
    GROUP BY p.contact_id
)
SELECT segment, messaged, count(*) AS contacts, count(*) FILTER (visits > 0) AS returned,
       CAST(sum(visits) AS BIGINT) AS visits, count(*) FILTER (visits > 0) / count(*) AS return_rate
FROM labelled GROUP BY segment, messaged
