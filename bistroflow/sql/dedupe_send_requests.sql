-- Each delivery request once.
SELECT DISTINCT ON (request_id) request_id, message_key, campaign_id, timezone('UTC', requested_at) AS requested_at,
       action, to_email, customer_name, subject, body, sender_email
FROM send_requests
