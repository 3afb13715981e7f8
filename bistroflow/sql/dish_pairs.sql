-- Visits with both of two dish names, and how far that exceeds chance.
WITH latest AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1
), named AS (
    SELECT DISTINCT v.ticket_id, d.dish_name
    FROM latest v JOIN ticket_lines l ON l.ticket_id = v.ticket_id JOIN dishes d ON d.dish_id = l.dish_id
    WHERE v.state = 'COMPLETED' AND l.quantity > 0 AND d.dish_name IS NOT NULL
), own AS (
    SELECT dish_name, count(*) AS n FROM named GROUP BY dish_name
), pairs AS (
    SELECT a.dish_name AS dish_a, b.dish_name AS dish_b, count(*) AS visits
    FROM named a JOIN named b ON a.ticket_id = b.ticket_id AND a.dish_name < b.dish_name
    GROUP BY a.dish_name, b.dish_name
)
SELECT dish_a, dish_b, visits,
       CAST(visits AS DOUBLE) * (SELECT count(DISTINCT ticket_id) FROM named) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN own x ON x.dish_name = dish_a JOIN own y ON y.dish_name = dish_b
