-- Seeded split: bucket = first 8 hex digits of md5('42:' || message_id) mod 100 + 1; train above 33.
WITH ids AS (SELECT DISTINCT message_id FROM collect_messages),
b AS (
    SELECT message_id,
        CAST(CAST(('0x' || substr(md5('42:' || message_id), 1, 8)) AS UBIGINT) % 100 + 1 AS INTEGER) AS bucket
    FROM ids
)
SELECT message_id, bucket, CASE WHEN bucket > 33 THEN 'train' ELSE 'validation' END AS dataset FROM b
