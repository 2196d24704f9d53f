-- Cleaned ONE_HOUR candles in [as_of - 1 day, as_of) with as_of = 2025-07-01 00:00 UTC.
WITH typed AS (
    SELECT provider, product_id,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(open) AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(high) AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
        fetched_at
    FROM exchange_candles
    WHERE granularity = 'ONE_HOUR'
)
SELECT provider, product_id, start, open, high, low, close, volume, fetched_at
FROM typed
WHERE start IS NOT NULL AND close IS NOT NULL
  AND start >= 1751328000 - 86400 AND start < 1751328000
QUALIFY row_number() OVER (PARTITION BY provider, product_id, start ORDER BY fetched_at DESC) = 1
