-- Rule offer and message for every current contact as of 2025-09-30 (lapsed after 30 days); blank names are left out.
WITH people AS (
    SELECT * FROM contacts
    WHERE CAST(timezone('UTC', updated_at) AS DATE) <= DATE '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1
), latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), v AS (
    SELECT ticket_id, contact_id, CAST(timezone('UTC', opened_at) AS DATE) AS d FROM latest
    WHERE state = 'COMPLETED' AND contact_id IS NOT NULL
      AND CAST(timezone('UTC', opened_at) AS DATE) <= DATE '2025-09-30'
), stats AS (
    SELECT contact_id, count(*) AS visit_count, date_diff('day', max(d), DATE '2025-09-30') AS days
    FROM v GROUP BY contact_id
), td AS (
    SELECT DISTINCT l.ticket_id, d.dish_name
    FROM ticket_lines l JOIN dishes d ON l.dish_id = d.dish_id WHERE l.quantity > 0
), fav AS (
    SELECT v.contact_id, td.dish_name
    FROM v JOIN td ON v.ticket_id = td.ticket_id
    GROUP BY v.contact_id, td.dish_name
    QUALIFY row_number() OVER (PARTITION BY v.contact_id ORDER BY count(*) DESC, td.dish_name COLLATE "binary") = 1
), prof AS (
    SELECT p.contact_id AS customer_id,
           coalesce(p.display_name, 'Valued Customer') AS name,
           coalesce(f.dish_name, 'your favorite dish') AS dish,
           coalesce(s.days, 0) AS days,
           coalesce(s.visit_count, 0) AS visits,
           CASE WHEN coalesce(s.visit_count, 0) <= 1 THEN 'new_customer'
                WHEN s.days > 30 THEN 're-engagement' ELSE 'loyal' END AS segment
    FROM people p LEFT JOIN stats s ON p.contact_id = s.contact_id LEFT JOIN fav f ON p.contact_id = f.contact_id
    WHERE NOT p.is_deleted AND (p.display_name IS NULL OR regexp_matches(p.display_name, '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
), priced AS (
    SELECT *,
           CASE segment WHEN 're-engagement' THEN 25 WHEN 'loyal' THEN 20 WHEN 'new_customer' THEN 30 ELSE 20 END AS base,
           regexp_extract(name, '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 0) AS first_name
    FROM prof
), final AS (
    SELECT *, CAST(CASE WHEN days > 60 THEN least(base + 5, 30) ELSE base END AS INTEGER) AS discount FROM priced
)
SELECT customer_id, segment, discount, first_name,
       CASE segment
            WHEN 're-engagement' THEN 'We miss your ' || dish || ', ' || first_name || '!'
            WHEN 'loyal' THEN 'VIP ' || discount || '% off for ' || first_name || ' ' || chr(127881)
            ELSE 'Come back soon, ' || first_name || '!' END AS subject,
       CASE segment
            WHEN 're-engagement' THEN 'Hi ' || first_name || ',' || chr(10) || chr(10) || 'It''s been ' || days
                 || ' days since you enjoyed our ' || dish || '. Come back for ' || discount
                 || '% off! We''ve missed you.' || chr(10) || chr(10) || 'See you soon!'
            WHEN 'loyal' THEN 'Hi ' || first_name || ',' || chr(10) || chr(10) || 'As a loyal customer with ' || visits
                 || ' visits, enjoy ' || discount || '% off your next ' || dish || '!' || chr(10) || chr(10)
                 || 'Thank you for being awesome!'
            ELSE 'Hi ' || first_name || ',' || chr(10) || chr(10) || 'We loved serving you! Bring friends and get '
                 || discount || '% off your group''s meal.' || chr(10) || chr(10) || 'Hope to see you again!' END AS body
FROM final
