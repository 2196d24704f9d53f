-- One row per trade: the first delivery's payload, typed price and size, delivery count and delay.
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS n
    FROM trade_ticks
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
SELECT trade_id, provider, product_id, trade_time,
    CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(size), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(size) AS DOUBLE) END AS size,
    side,
    received_at AS first_received_at,
    CAST(n AS INTEGER) AS deliveries,
    (epoch_us(received_at) - epoch_us(trade_time)) / 1e6 AS delay_seconds
FROM firsts
