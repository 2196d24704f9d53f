-- BM25 of every log that shares a word with a query, and the best k of them.
WITH logs AS (SELECT log_id, any_value(content) AS content FROM trader_logs GROUP BY log_id),
held AS (
    SELECT log_id, content, regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+') AS words FROM logs
    WHERE len(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{Nd}]+')) > 0
),
total AS (SELECT count(*) AS logs, avg(len(words)) AS length FROM held),
counts AS (
    SELECT log_id, word, length, count(*) AS f FROM (SELECT log_id, len(words) AS length, unnest(words) AS word FROM held)
    GROUP BY ALL
),
scores AS (
    SELECT log_id, word,
        ln(1 + (t.logs - count(*) OVER (PARTITION BY word) + 0.5) / (count(*) OVER (PARTITION BY word) + 0.5))
            * 2.2 * f / (f + 0.3 + 0.9 * c.length / t.length) AS score
    FROM counts c, total t
),
wanted AS (
    SELECT query_id, coalesce(top_k, 5) AS k, unnest(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM log_queries WHERE coalesce(top_k, 5) > 0
),
found AS (SELECT query_id, k, log_id, sum(score) AS score FROM wanted JOIN scores USING (word) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, log_id) AS rank FROM found)
SELECT query_id, CAST(rank AS INTEGER) AS rank, log_id, score, content FROM ranked JOIN held USING (log_id) WHERE rank <= k
