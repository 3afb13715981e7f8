-- Completed visits, units and distinct diners per dish name.
WITH latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), done AS (
    SELECT ticket_id, contact_id FROM latest WHERE state = 'COMPLETED'
), lines AS (
    SELECT DISTINCT ON (ticket_id, line_no) ticket_id, line_no, dish_id, quantity
    FROM ticket_lines WHERE quantity > 0 AND dish_id IS NOT NULL
)
SELECT d.dish_name,
       count(DISTINCT l.ticket_id) AS visits,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       count(DISTINCT v.contact_id) AS diners
FROM lines l JOIN dishes d ON l.dish_id = d.dish_id JOIN done v ON l.ticket_id = v.ticket_id
GROUP BY d.dish_name
