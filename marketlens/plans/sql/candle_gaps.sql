-- Whole hours between a product's first and last cleaned ONE_HOUR candle that no candle starts at.
WITH typed AS (
    SELECT provider, product_id,
        CASE WHEN regexp_full_match(trim(start), '[+-]?[0-9]+') THEN TRY_CAST(trim(start) AS BIGINT) END AS start,
        CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
        fetched_at
    FROM exchange_candles
    WHERE granularity = 'ONE_HOUR'
),
clean AS (SELECT DISTINCT provider, product_id, start FROM typed WHERE start IS NOT NULL AND close IS NOT NULL),
ends AS (SELECT provider, product_id, min(start) AS lo, max(start) AS hi FROM clean GROUP BY provider, product_id),
hours AS (
    SELECT provider, product_id, unnest(range((lo // 3600 + 1) * 3600, hi, 3600)) AS start
    FROM ends
)
SELECT * FROM hours ANTI JOIN clean USING (provider, product_id, start)
