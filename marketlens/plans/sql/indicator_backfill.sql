-- Daily snapshots at each UTC midnight from 2025-06-02 to 2025-07-01 for every product.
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
days AS (SELECT to_timestamp(1748822400 + 86400 * i) AS as_of FROM range(30) t(i)),
grid AS (SELECT DISTINCT c.provider, c.product_id, d.as_of FROM clean c CROSS JOIN days d),
win AS (SELECT c.*, d.as_of FROM clean c JOIN days d ON c.start >= epoch(d.as_of) - 86400 AND c.start < epoch(d.as_of)),
series AS (
    SELECT *,
        close - lag(close) OVER w AS d,
        volume - lag(volume) OVER w AS vd,
        count(*) OVER (PARTITION BY provider, product_id, as_of) - row_number() OVER w AS back
    FROM win
    WINDOW w AS (PARTITION BY provider, product_id, as_of ORDER BY start)
),
moves AS (SELECT *, greatest(coalesce(d, 0), 0) AS gain, greatest(coalesce(-d, 0), 0) AS loss FROM series),
agg AS (
    SELECT provider, product_id, as_of, count(*) AS n,
        avg(close) FILTER (WHERE back < 5) AS avg5,
        stddev_samp(close) FILTER (WHERE back < 5) AS std5,
        list_reduce(list(close ORDER BY start), lambda a, x: a + (x - a) / 3) AS ema,
        avg(gain) FILTER (WHERE back < 14) AS g,
        avg(loss) FILTER (WHERE back < 14) AS l,
        max(d) FILTER (WHERE back = 0) AS pc,
        max(vd) FILTER (WHERE back = 0) AS vc,
        max(close) AS hi, min(close) AS lo, sum(gain) AS bm, sum(loss) AS sm
    FROM moves
    GROUP BY provider, product_id, as_of
)
SELECT p.provider, p.product_id, p.as_of, coalesce(a.n, 0) AS candle_count,
    CASE WHEN n >= 5 THEN avg5 END AS rolling_avg,
    CASE WHEN n >= 5 THEN ema END AS ema,
    CASE WHEN n >= 5 AND l <> 0 THEN 100 - 100 / (1 + g / l) END AS rsi,
    CASE WHEN n >= 5 THEN avg5 + 2 * std5 END AS bollinger_upper,
    CASE WHEN n >= 5 THEN avg5 - 2 * std5 END AS bollinger_lower,
    CASE WHEN n >= 5 THEN pc END AS price_change,
    CASE WHEN n >= 5 THEN vc END AS volume_change,
    CASE WHEN n >= 5 THEN hi END AS daily_high,
    CASE WHEN n >= 5 THEN lo END AS daily_low,
    CASE WHEN n >= 5 THEN bm END AS buying_momentum,
    CASE WHEN n >= 5 THEN sm END AS selling_momentum
FROM grid p LEFT JOIN agg a ON p.provider = a.provider AND p.product_id = a.product_id AND p.as_of = a.as_of
