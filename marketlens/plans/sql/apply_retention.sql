-- Keep flag per stored object: last modified after 2025-07-01 minus 60 days.
SELECT object_key, max(last_modified) AS last_modified, count(*) AS line_count,
    max(last_modified) > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 60 DAY AS keep
FROM bucket_lines
GROUP BY object_key
