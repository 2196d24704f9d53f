-- Registry entry of each request's prompt type, matched exactly.
WITH first AS (
    SELECT * FROM prompt_requests
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
),
r AS (
    SELECT message_id,
        json_extract_string(
            CASE WHEN json_type(CASE WHEN json_valid(body) THEN body ELSE '[]' END) = 'OBJECT' THEN body ELSE '{}' END,
            '$.prompt') AS prompt_type
    FROM first
)
SELECT r.message_id, r.prompt_type, c.prompt_type IS NOT NULL AS matched, c.version, c.description, c.template
FROM r LEFT JOIN prompt_catalog c ON r.prompt_type = c.prompt_type
