-- One-sentence receipt and delivery status per recorded attempt.
SELECT attempt_id,
       CASE WHEN backend = 'mock' THEN 'logged' WHEN backend IN ('ses', 'agentcore') THEN CASE WHEN accepted THEN 'sent' ELSE 'failed' END WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'logged' WHEN accepted THEN 'sent' ELSE 'failed' END ELSE 'failed' END AS status,
       CASE WHEN backend = 'mock' THEN 'Email sent to ' || coalesce(customer_name, 'None')
            WHEN backend = 'ses' THEN CASE WHEN accepted
                 THEN 'Email sent to ' || coalesce(customer_name, 'None') || ' - ID: ' || coalesce(provider_message_id, 'None')
                 ELSE 'Failed to send email: ' || coalesce(error, 'None') END
            WHEN backend = 'smtp' THEN CASE WHEN accepted IS NULL THEN 'Email logged for ' || coalesce(customer_name, 'None') || ' (SMTP not configured)'
                 WHEN accepted THEN 'Email sent to ' || coalesce(customer_name, 'None') || ' via SMTP'
                 ELSE 'SMTP error: ' || coalesce(error, 'None') END
            WHEN backend = 'agentcore' THEN CASE WHEN accepted THEN 'Email sent to ' || coalesce(customer_name, 'None') || ' via AgentCore'
                 ELSE 'Failed to send email: ' || coalesce(error, 'Unknown error') END
            ELSE 'Unknown email backend: ' || coalesce(backend, requested_backend, 'None') END AS text_receipt
FROM send_attempts
