-- Typed, trend-labelled candles of accepted historical messages, one row per list position.
WITH first AS (
    SELECT * FROM collect_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
p AS (
    SELECT message_id, body, json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT' AS obj FROM first
),
f AS (
    SELECT message_id, obj,
        CASE WHEN obj THEN len(json_keys((CASE WHEN json_valid(body) THEN body ELSE '{}' END))) END AS n_keys,
        CASE WHEN obj THEN json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.provider') END AS provider,
        CASE WHEN obj THEN json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.product_id') END AS product_id,
        CASE WHEN obj THEN json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.correlation_id') END AS correlation_id,
        CASE WHEN obj THEN json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.data_collection_type') END AS t,
        CASE WHEN obj THEN coalesce(json_extract((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.candle_sticks[*]'), []) ELSE [] END AS candles,
        CASE WHEN obj THEN coalesce(json_extract((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.entry_positions[*]'), [])
                        || coalesce(json_extract((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.exit_positions[*]'), []) ELSE [] END AS orders,
        CAST(CAST(('0x' || substr(md5('42:' || message_id), 1, 8)) AS UBIGINT) % 100 + 1 AS INTEGER) AS bucket
    FROM p
),
g AS (
    SELECT *,
        CASE WHEN coalesce(t, '') = '' THEN 'POSITION' ELSE t END AS et,
        list_filter(list_transform(candles, lambda e:
            CASE WHEN json_extract_string(e, '$.start') IS NULL THEN '''start'''
                 WHEN json_extract_string(e, '$.open') IS NULL THEN '''open'''
                 WHEN json_extract_string(e, '$.high') IS NULL THEN '''high'''
                 WHEN json_extract_string(e, '$.low') IS NULL THEN '''low'''
                 WHEN json_extract_string(e, '$.close') IS NULL THEN '''close'''
                 WHEN json_extract_string(e, '$.volume') IS NULL THEN '''volume''' END), lambda x: x IS NOT NULL)[1] AS candle_gap,
        list_filter(list_transform(orders, lambda e:
            CASE WHEN json_extract_string(e, '$.average_filled_price') IS NULL THEN '''average_filled_price'''
                 WHEN json_extract_string(e, '$.filled_value') IS NULL THEN '''filled_value'''
                 WHEN json_extract_string(e, '$.outstanding_hold_amount') IS NULL THEN '''outstanding_hold_amount'''
                 WHEN json_extract_string(e, '$.total_fees') IS NULL THEN '''total_fees'''
                 WHEN json_extract_string(e, '$.total_value_after_fees') IS NULL THEN '''total_value_after_fees'''
                 WHEN json_extract_string(e, '$.number_of_fills') IS NULL THEN '''number_of_fills'''
                 WHEN json_extract_string(e, '$.fee') IS NULL THEN '''fee'''
                 WHEN json_extract_string(e, '$.filled_size') IS NULL THEN '''filled_size'''
                 WHEN json_extract_string(e, '$.side') IS NULL THEN '''side''' END), lambda x: x IS NOT NULL)[1] AS order_gap
    FROM f
),
r AS (
    SELECT message_id, provider, product_id, correlation_id, candles, orders, bucket,
        CASE WHEN NOT obj OR n_keys = 0 OR coalesce(provider, '') = '' OR coalesce(product_id, '') = ''
                  OR coalesce(correlation_id, '') = '' THEN NULL
             WHEN et = 'historical' THEN 'candles' WHEN et = 'POSITION' THEN 'orders' END AS route,
        CASE WHEN NOT obj OR n_keys = 0 THEN 'No body found in the record'
             WHEN coalesce(provider, '') = '' OR coalesce(product_id, '') = '' OR coalesce(correlation_id, '') = ''
                 THEN 'Missing required attributes in the message'
             WHEN et NOT IN ('historical', 'POSITION') THEN 'Unsupported data collection type'
             WHEN et = 'historical' AND candle_gap IS NOT NULL THEN candle_gap
             WHEN et = 'POSITION' AND order_gap IS NOT NULL THEN order_gap
        END AS failure,
        CASE WHEN NOT obj OR n_keys = 0 THEN 500
             WHEN coalesce(provider, '') = '' OR coalesce(product_id, '') = '' OR coalesce(correlation_id, '') = '' THEN 500
             WHEN et NOT IN ('historical', 'POSITION') THEN 400
             WHEN et = 'historical' AND candle_gap IS NOT NULL THEN 500
             WHEN et = 'POSITION' AND order_gap IS NOT NULL THEN 500
             ELSE 200 END AS status_code
    FROM g
),
acc AS (
    SELECT message_id, provider, product_id, candles, unnest(range(len(candles))) AS pos
    FROM r WHERE status_code = 200 AND route = 'candles'
),
c AS (
    SELECT message_id, CAST(pos AS INTEGER) AS pos, provider, product_id,
        json_extract_string(candles[pos + 1], '$.start') AS s,
        CASE WHEN regexp_full_match(trim(json_extract_string(candles[pos + 1], '$.open')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(candles[pos + 1], '$.open')) AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(trim(json_extract_string(candles[pos + 1], '$.high')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(candles[pos + 1], '$.high')) AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(trim(json_extract_string(candles[pos + 1], '$.low')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(candles[pos + 1], '$.low')) AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(trim(json_extract_string(candles[pos + 1], '$.close')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(candles[pos + 1], '$.close')) AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(trim(json_extract_string(candles[pos + 1], '$.volume')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(candles[pos + 1], '$.volume')) AS DOUBLE) END AS volume
    FROM acc
)
SELECT message_id, pos, provider, product_id,
    CASE WHEN regexp_full_match(trim(s), '[+-]?[0-9]+') THEN TRY_CAST(trim(s) AS BIGINT) END AS start,
    open, high, low, close, volume,
    CASE WHEN open IS NOT NULL AND close IS NOT NULL AND close > open THEN 'up' ELSE 'down' END AS trend
FROM c
