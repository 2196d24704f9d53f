-- Share of correct thresholded predictions per product and dataset.
WITH samples AS (
    SELECT object_key, line_no, provider, product_id, dataset, label,
        [coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 1)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 1)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 2)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 2)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 3)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 3)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 4)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 4)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 5)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 5)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 6)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 6)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 7)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 7)[1].v) AS DOUBLE) END, 0.0), coalesce(CASE WHEN regexp_full_match(trim(list_filter(pairs, lambda p: p.i = 8)[1].v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(list_filter(pairs, lambda p: p.i = 8)[1].v) AS DOUBLE) END, 0.0)] AS features,
        list_max(list_transform(list_filter(pairs, lambda p: p.i BETWEEN 1 AND 8), lambda p: p.i)) AS max_index
    FROM (
        SELECT *, list_transform(list_filter(t[2:], lambda x: contains(x, ':')),
            lambda x: {'i': TRY_CAST(split_part(x, ':', 1) AS INTEGER), 'v': substr(x, strpos(x, ':') + 1)}) AS pairs
        FROM (
            SELECT *, CASE WHEN regexp_full_match(trim(t[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(t[1]) AS DOUBLE) END AS label
            FROM (
                SELECT object_key, line_no, parts[1] AS provider, parts[2] AS product_id, parts[3] AS dataset,
                    regexp_split_to_array(trim(line), '\s+') AS t
                FROM (SELECT *, string_split(object_key, '/') AS parts FROM bucket_lines)
                WHERE len(parts) = 4 AND parts[3] IN ('train', 'validation') AND ends_with(parts[4], '.libsvm')
                  AND trim(line) <> ''
            )
        )
        WHERE label IS NOT NULL
    )
),
scored AS (
    SELECT object_key, line_no, provider, product_id, dataset, CAST(label AS INTEGER) AS label,
        least(greatest(features[6], 0.0), 10.0) / 10.0 AS score
    FROM samples WHERE label IN (0, 1)
),
predicted AS (SELECT *, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM scored)
SELECT provider, product_id, dataset, count(*) AS samples, avg(CAST(prediction = label AS DOUBLE)) AS accuracy
FROM predicted GROUP BY provider, product_id, dataset
