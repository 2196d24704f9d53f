-- Hourly OHLCV bars; per trade_id the earliest delivery with a finite positive price and size counts once.
WITH typed AS (
    SELECT trade_id, provider, product_id, trade_time, received_at,
        CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(trim(size), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(size) AS DOUBLE) END AS size
    FROM trade_ticks
),
trades AS (
    SELECT *, CAST(floor(epoch_us(trade_time) / 3600000000) * 3600 AS BIGINT) AS start
    FROM typed WHERE price > 0 AND size > 0
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
SELECT provider, product_id, start,
    arg_min(price, (trade_time, trade_id)) AS open,
    max(price) AS high, min(price) AS low,
    arg_max(price, (trade_time, trade_id)) AS close,
    sum(size) AS volume, count(*) AS trade_count
FROM trades
GROUP BY provider, product_id, start
