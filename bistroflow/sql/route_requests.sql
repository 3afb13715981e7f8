-- Route of every distinct delivery request.
WITH r AS (
    SELECT DISTINCT ON (request_id) *, coalesce(action, 'send_email') AS act,
           list_filter(['body', 'customer_name', 'subject', 'to_email'],
                       lambda f: (f = 'body' AND body IS NULL) OR (f = 'customer_name' AND customer_name IS NULL)
                         OR (f = 'subject' AND subject IS NULL) OR (f = 'to_email' AND to_email IS NULL)) AS miss
    FROM send_requests
), routed AS (
    SELECT *, CASE WHEN act = 'send_email' AND len(miss) = 0 THEN 'send'
                   WHEN act = 'send_email' THEN 'rejected'
                   WHEN act = 'get_status' THEN 'status' ELSE 'unknown' END AS route
    FROM r
)
SELECT request_id, route,
       CASE WHEN route = 'rejected' THEN miss ELSE CAST([] AS VARCHAR[]) END AS missing,
       CASE WHEN route = 'unknown' THEN 'Unknown action: ' || action END AS message
FROM routed
