-- Age of each message's first delivery; expired when older than 60 seconds.
WITH first AS (
    SELECT * FROM collect_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
)
SELECT message_id, sent_at, received_at,
    (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS age_seconds,
    (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 > 60 AS expired
FROM first
