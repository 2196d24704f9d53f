-- Accepted prompt requests with their HARBOR product's snapshot at 2025-07-01 when the prompt needs indicators.
WITH typed AS (
    SELECT provider, product_id,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        fetched_at
    FROM exchange_candles
    WHERE granularity = 'ONE_HOUR' AND provider = 'HARBOR'
),
valid AS (SELECT * FROM typed WHERE start IS NOT NULL AND close IS NOT NULL),
products AS (SELECT DISTINCT provider, product_id FROM valid),
clean AS (
    SELECT * FROM valid
    WHERE start >= 1751328000 - 86400 AND start < 1751328000
    QUALIFY row_number() OVER (PARTITION BY provider, product_id, start ORDER BY fetched_at DESC) = 1
),
series AS (
    SELECT *,
        close - lag(close) OVER w AS d,
        volume - lag(volume) OVER w AS vd,
        count(*) OVER (PARTITION BY provider, product_id) - row_number() OVER w AS back
    FROM clean
    WINDOW w AS (PARTITION BY provider, product_id ORDER BY start)
),
moves AS (SELECT *, greatest(coalesce(d, 0), 0) AS gain, greatest(coalesce(-d, 0), 0) AS loss FROM series),
agg AS (
    SELECT provider, product_id, count(*) AS n,
        avg(close) FILTER (WHERE back < 5) AS avg5,
        stddev_samp(close) FILTER (WHERE back < 5) AS std5,
        list_reduce(list(close ORDER BY start), lambda a, x: a + (x - a) / 3) AS ema,
        avg(gain) FILTER (WHERE back < 14) AS g,
        avg(loss) FILTER (WHERE back < 14) AS l,
        max(d) FILTER (WHERE back = 0) AS pc,
        max(vd) FILTER (WHERE back = 0) AS vc,
        max(close) AS hi, min(close) AS lo, sum(gain) AS bm, sum(loss) AS sm
    FROM moves
    GROUP BY provider, product_id
),
snapshot AS (SELECT p.provider, p.product_id, coalesce(a.n, 0) AS candle_count,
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
FROM products p LEFT JOIN agg a USING (provider, product_id)
),
first AS (
    SELECT * FROM prompt_requests
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
b AS (
    SELECT message_id,
        CASE WHEN json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT' THEN body ELSE '{}' END AS j
    FROM first
),
r AS (
    SELECT message_id,
        json_extract_string(j, '$.correlation_id') AS correlation_id,
        json_extract_string(j, '$.product_id') AS product_id,
        json_extract_string(j, '$.prompt') AS prompt_type
    FROM b
),
e AS (
    SELECT r.*,
        CASE WHEN coalesce(correlation_id, '') = '' THEN 'Correlation ID is required'
             WHEN prompt_type IS NULL OR prompt_type NOT IN (SELECT prompt_type FROM prompt_catalog) THEN 'Unsupported prompt type'
             WHEN coalesce(product_id, '') = '' THEN 'Product ID is required' END AS error
    FROM r
),
accepted AS (SELECT e.*, c.needs_indicators FROM e JOIN prompt_catalog c ON e.prompt_type = c.prompt_type WHERE e.error IS NULL)
SELECT a.message_id, a.correlation_id, a.product_id, a.prompt_type,
    CASE WHEN a.needs_indicators THEN coalesce(s.candle_count, 0) END AS candle_count,
    CASE WHEN a.needs_indicators THEN s.rolling_avg END AS rolling_avg,
    CASE WHEN a.needs_indicators THEN s.ema END AS ema,
    CASE WHEN a.needs_indicators THEN s.rsi END AS rsi,
    CASE WHEN a.needs_indicators THEN s.bollinger_upper END AS bollinger_upper,
    CASE WHEN a.needs_indicators THEN s.bollinger_lower END AS bollinger_lower,
    CASE WHEN a.needs_indicators THEN s.price_change END AS price_change,
    CASE WHEN a.needs_indicators THEN s.volume_change END AS volume_change,
    CASE WHEN a.needs_indicators THEN s.daily_high END AS daily_high,
    CASE WHEN a.needs_indicators THEN s.daily_low END AS daily_low,
    CASE WHEN a.needs_indicators THEN s.buying_momentum END AS buying_momentum,
    CASE WHEN a.needs_indicators THEN s.selling_momentum END AS selling_momentum
FROM accepted a LEFT JOIN snapshot s ON a.product_id = s.product_id
