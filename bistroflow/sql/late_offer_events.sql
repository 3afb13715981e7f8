-- Offer events received more than 60 seconds after they happened.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM offer_events)
SELECT event_id, CAST(timezone('UTC', event_time) AS DATE) AS event_day,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM e WHERE epoch_us(received_at) - epoch_us(event_time) > 60000000
