-- Per-candle indicator series over each product's whole cleaned ONE_HOUR history.
WITH typed AS (
    SELECT provider, product_id,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        fetched_at
    FROM exchange_candles
    WHERE granularity = 'ONE_HOUR'
),
clean AS (
    SELECT * FROM typed WHERE start IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider, product_id, start ORDER BY fetched_at DESC) = 1
),
s AS (
    SELECT *,
        close - lag(close) OVER w AS d,
        volume - lag(volume) OVER w AS vd,
        count(*) OVER w5 AS n5,
        avg(close) OVER w5 AS a5,
        stddev_samp(close) OVER w5 AS s5,
        list_reduce(list(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda a, x: a + (x - a) / 3) AS ema
    FROM clean
    WINDOW w AS (PARTITION BY provider, product_id ORDER BY start),
           w5 AS (PARTITION BY provider, product_id ORDER BY start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
g AS (SELECT *, greatest(coalesce(d, 0), 0) AS gain, greatest(coalesce(-d, 0), 0) AS loss FROM s),
r AS (
    SELECT *,
        avg(gain) OVER w14 AS gm, avg(loss) OVER w14 AS lm
    FROM g
    WINDOW w14 AS (PARTITION BY provider, product_id ORDER BY start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT provider, product_id, start, close,
    CASE WHEN n5 >= 5 THEN a5 END AS rolling_avg,
    ema,
    CASE WHEN n5 >= 5 THEN a5 + 2 * s5 END AS bollinger_upper,
    CASE WHEN n5 >= 5 THEN a5 - 2 * s5 END AS bollinger_lower,
    gain, loss,
    CASE WHEN lm <> 0 THEN 100 - 100 / (1 + gm / lm) END AS rsi,
    d AS price_change,
    vd AS volume_change
FROM r
