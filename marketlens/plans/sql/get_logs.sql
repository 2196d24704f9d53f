-- Lookup of every stored log id plus two ids that never exist.
WITH wanted AS (
    SELECT DISTINCT log_id FROM (SELECT log_id FROM trader_logs UNION ALL SELECT 'L-999' UNION ALL SELECT '')
),
logs AS (SELECT log_id, any_value(content) AS content FROM trader_logs GROUP BY log_id)
SELECT w.log_id,
    CASE WHEN l.log_id IS NOT NULL THEN 1.0 END AS score,
    l.content,
    CASE WHEN l.log_id IS NULL THEN 'Log not found' END AS error
FROM wanted w LEFT JOIN logs l USING (log_id)
