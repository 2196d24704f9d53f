-- Brute-force cosine top-k per query; queries without a vector get the first k ids with score 1.0.
WITH logs AS (
    SELECT log_id, any_value(content) AS content, any_value(embedding) AS embedding FROM trader_logs GROUP BY log_id
),
q AS (SELECT query_id, embedding, coalesce(top_k, 5) AS k FROM log_queries WHERE coalesce(top_k, 5) > 0),
scored AS (
    SELECT q.query_id, q.k, l.log_id, l.content,
        list_dot_product(CAST(l.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))
            / (sqrt(list_dot_product(CAST(l.embedding AS DOUBLE[]), CAST(l.embedding AS DOUBLE[])))
               * sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])))) AS score
    FROM q JOIN logs l ON q.embedding IS NOT NULL AND l.embedding IS NOT NULL AND len(l.embedding) = len(q.embedding)
    WHERE list_dot_product(CAST(l.embedding AS DOUBLE[]), CAST(l.embedding AS DOUBLE[])) > 0
      AND list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[])) > 0
    UNION ALL
    SELECT q.query_id, q.k, l.log_id, l.content, 1.0 AS score
    FROM q JOIN logs l ON q.embedding IS NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, log_id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, log_id, score, content FROM ranked WHERE rank <= k
