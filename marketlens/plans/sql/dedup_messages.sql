-- First delivery per message id, grouped by provider/product with an explicit sequence.
WITH first AS (
    SELECT * FROM collect_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
k AS (
    SELECT *,
        CASE WHEN json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT'
             THEN json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.provider') || '/' || json_extract_string((CASE WHEN json_valid(body) THEN body ELSE '{}' END), '$.product_id') END AS group_key
    FROM first
)
SELECT message_id, sent_at, received_at, body, group_key,
    row_number() OVER (PARTITION BY group_key ORDER BY received_at, message_id) AS seq
FROM k
