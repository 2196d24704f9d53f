-- Candle store after upserting every accepted fetch: latest fetch per key and the number of distinct fetch times.
WITH typed AS (
    SELECT provider, product_id, granularity,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(open) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(high) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(low) AS DOUBLE) END AS low, CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        fetched_at
    FROM exchange_candles
),
accepted AS (SELECT * FROM typed WHERE start IS NOT NULL AND close IS NOT NULL),
fetches AS (
    SELECT provider, product_id, granularity, start, CAST(count(DISTINCT fetched_at) AS INTEGER) AS fetches
    FROM accepted GROUP BY ALL
),
latest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY provider, product_id, granularity, start ORDER BY fetched_at DESC) = 1
)
SELECT l.provider, l.product_id, l.granularity, l.start, l.open, l.high, l.low, l.close, l.volume, l.fetched_at, f.fetches
FROM latest l JOIN fetches f USING (provider, product_id, granularity, start)
