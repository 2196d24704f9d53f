-- Lines of HARBOR/BTC-USD/train objects, by exact key prefix.
SELECT object_key, line_no, line, last_modified
FROM bucket_lines
WHERE starts_with(object_key, 'HARBOR/BTC-USD/train/')
