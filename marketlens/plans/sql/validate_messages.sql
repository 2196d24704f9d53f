-- Body and required-key checks of each collection message, first failure wins.
WITH first AS (
    SELECT * FROM collect_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
p AS (
    SELECT message_id, body,
        json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT' AS obj
    FROM first
),
c AS (
    SELECT message_id,
        CASE WHEN NOT obj OR len(json_keys((CASE WHEN json_valid(body) THEN body ELSE '{}' END))) = 0 THEN 'No body found in the record'
             WHEN coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.provider'), '') = ''
               OR coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.product_id'), '') = ''
               OR coalesce(json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.correlation_id'), '') = ''
             THEN 'Missing required attributes in the message'
        END AS reason
    FROM p
)
SELECT message_id, CAST(CASE WHEN reason IS NULL THEN 200 ELSE 500 END AS INTEGER) AS status_code, reason,
    reason IS NULL AS accepted
FROM c
