-- Typed candle rows of historical CSV lines, fields by position.
WITH csv AS (
    SELECT object_key, line_no, parts[1] AS provider, parts[2] AS product_id, f
    FROM (SELECT *, string_split(object_key, '/') AS parts, string_split(line, ',') AS f FROM bucket_lines)
    WHERE len(parts) = 4 AND parts[3] = 'historical' AND ends_with(parts[4], '.csv')
      AND trim(line) <> '' AND coalesce(f[1], '') <> 'start'
)
SELECT object_key, line_no, provider, product_id,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS start,
    CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS open, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS high, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS low, CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS close, CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS volume,
    CASE WHEN f[7] <> '' THEN f[7] END AS trend
FROM csv
