-- LIBSVM text of each historical CSV line: trend label, then start, low, high, open, close, volume.
WITH csv AS (
    SELECT object_key, line_no, parts[1] AS provider, parts[2] AS product_id, f
    FROM (SELECT *, string_split(object_key, '/') AS parts, string_split(line, ',') AS f FROM bucket_lines)
    WHERE len(parts) = 4 AND parts[3] = 'historical' AND ends_with(parts[4], '.csv')
      AND trim(line) <> '' AND coalesce(f[1], '') <> 'start'
)
SELECT object_key, line_no, provider, product_id,
    CASE WHEN f[7] = 'up' THEN '1' ELSE '0' END
    || ' 1:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[1]) AS DOUBLE) END IS NOT NULL THEN f[1] ELSE '0' END || ' 2:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END IS NOT NULL THEN f[4] ELSE '0' END || ' 3:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[3]) AS DOUBLE) END IS NOT NULL THEN f[3] ELSE '0' END
    || ' 4:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END IS NOT NULL THEN f[2] ELSE '0' END || ' 5:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END IS NOT NULL THEN f[5] ELSE '0' END || ' 6:' || CASE WHEN CASE WHEN regexp_full_match(trim(f[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[6]) AS DOUBLE) END IS NOT NULL THEN f[6] ELSE '0' END AS libsvm
FROM csv
