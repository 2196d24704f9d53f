-- Routing of valid collection messages by exact data collection type.
WITH first AS (
    SELECT * FROM collect_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
valid AS (
    SELECT message_id,
        json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.provider') AS provider,
        json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.product_id') AS product_id,
        json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.data_collection_type') AS t
    FROM first
    WHERE json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT'
      AND len(json_keys((CASE WHEN json_valid(body) THEN body ELSE '{}' END))) > 0
      AND coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.provider'), '') <> ''
      AND coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.product_id'), '') <> ''
      AND coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.correlation_id'), '') <> ''
),
r AS (
    SELECT *, CASE WHEN coalesce(t, '') = '' THEN 'POSITION' ELSE t END AS effective_type FROM valid
)
SELECT message_id, provider, product_id, effective_type,
    CASE effective_type WHEN 'historical' THEN 'candles' WHEN 'POSITION' THEN 'orders' END AS route,
    CAST(CASE WHEN effective_type IN ('historical', 'POSITION') THEN 200 ELSE 400 END AS INTEGER) AS status_code,
    CASE WHEN effective_type NOT IN ('historical', 'POSITION') THEN 'Unsupported data collection type' END AS reason
FROM r
