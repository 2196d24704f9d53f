-- Accepted prompt requests with HARBOR indicators over the 24 hours before each request, from the candles fetched by then.
WITH typed AS (
    SELECT product_id,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        fetched_at
    FROM exchange_candles
    WHERE granularity = 'ONE_HOUR' AND provider = 'HARBOR'
),
first AS (
    SELECT * FROM prompt_requests
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
b AS (
    SELECT message_id, received_at,
        CASE WHEN json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT' THEN body ELSE '{}' END AS j
    FROM first
),
r AS (
    SELECT message_id, received_at,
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
accepted AS (SELECT e.*, c.needs_indicators FROM e JOIN prompt_catalog c ON e.prompt_type = c.prompt_type WHERE e.error IS NULL),
timed AS (SELECT *, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS as_of FROM accepted),
known AS (
    SELECT t.message_id, c.start, c.close, c.volume
    FROM timed t JOIN typed c ON t.product_id = c.product_id AND t.needs_indicators
        AND c.start >= t.as_of - 86400 AND c.start < t.as_of AND c.fetched_at <= t.received_at
    WHERE c.close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.message_id, c.start ORDER BY c.fetched_at DESC) = 1
),
series AS (
    SELECT *, close - lag(close) OVER w AS d, volume - lag(volume) OVER w AS vd,
        count(*) OVER (PARTITION BY message_id) - row_number() OVER w AS back
    FROM known
    WINDOW w AS (PARTITION BY message_id ORDER BY start)
),
moves AS (SELECT *, greatest(coalesce(d, 0), 0) AS gain, greatest(coalesce(-d, 0), 0) AS loss FROM series),
agg AS (
    SELECT message_id, count(*) AS n,
        avg(close) FILTER (WHERE back < 5) AS avg5, stddev_samp(close) FILTER (WHERE back < 5) AS std5,
        list_reduce(list(close ORDER BY start), lambda a, x: a + (x - a) / 3) AS ema,
        avg(gain) FILTER (WHERE back < 14) AS g, avg(loss) FILTER (WHERE back < 14) AS l,
        max(d) FILTER (WHERE back = 0) AS pc, max(vd) FILTER (WHERE back = 0) AS vc,
        max(close) AS hi, min(close) AS lo, sum(gain) AS bm, sum(loss) AS sm
    FROM moves GROUP BY message_id
)
SELECT t.message_id, t.correlation_id, t.product_id, t.prompt_type, t.as_of,
    CASE WHEN t.needs_indicators THEN coalesce(n, 0) END AS candle_count,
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
FROM timed t LEFT JOIN agg USING (message_id)
