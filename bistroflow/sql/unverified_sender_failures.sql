-- SES sends refused because the sender is not verified, per sender.
SELECT sender_email, count(*) AS failures,
       timezone('UTC', min(attempted_at)) AS first_at, timezone('UTC', max(attempted_at)) AS last_at
FROM send_attempts
WHERE backend = 'ses' AND NOT coalesce(accepted, false)
  AND contains(error, 'MessageRejected') AND contains(error, 'not verified')
GROUP BY sender_email
