"""Log search: exact top-k cosine similarity, and id lookup.

Exact search never materialises (query, log) pairs: queries are broadcast
in chunks of bounded size, each log partition scores its logs against the
chunk with one matrix product and emits only its local top ``k`` per
query, and a final window ranks the few survivors.  Approximate search has an
index of its own (:mod:`marketlens.operators.vector_index`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlens.session import ship_python_package
from marketlens.sources.stored import materialize

DEFAULT_TOP_K = 5
QUERY_CHUNK = 4096
# Scores that a task computes at once, and hits that it holds.
SCORES_AT_ONCE, HELD_HITS = 2_000_000, 500_000
NOT_FOUND = "Log not found"

HIT_SCHEMA = StructType(
    [
        StructField("query_id", StringType()),
        StructField("log_id", StringType()),
        StructField("score", DoubleType()),
    ]
)
HIT_COLUMNS = ["query_id", "rank", "log_id", "score", "content"]


def unique_logs(logs: DataFrame) -> DataFrame:
    """One row per ``log_id`` (copies of a log are identical)."""
    return logs.groupBy("log_id").agg(
        F.first("content", ignorenulls=False).alias("content"),
        F.first("embedding", ignorenulls=False).alias("embedding"),
    )


def resolved_queries(queries: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    k = F.coalesce(F.col("top_k"), F.lit(default_k)).cast("int")
    return queries.select("query_id", "embedding", k.alias("k")).where(F.col("k") > 0)


def _best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by id."""
    if len(scores) > k:
        # Every tie of the k-th score stays in, so that the order by id is exact.
        high = np.nonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])[0]
        scores, ids = scores[high], ids[high]
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], ids[i]))[:k]
    return scores[order], ids[order]


def _local_top_k(batches: Iterator[pd.DataFrame], chunk) -> Iterator[pd.DataFrame]:
    """Score a stream of logs against a broadcast query chunk; keep local winners.

    Only the best logs so far of each query are held.  If these are very many,
    they are given out early: the final ranking sorts them out.
    """
    qids, qvecs, ks = chunk.value
    by_length: dict[int, list[int]] = {}
    for j, vector in enumerate(qvecs):
        if np.linalg.norm(vector) > 0:
            by_length.setdefault(len(vector), []).append(j)
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    held = 0

    def winners() -> pd.DataFrame:
        return pd.DataFrame(
            {
                "query_id": np.repeat([qids[j] for j in best], [len(ids) for _, ids in best.values()]),
                "log_id": np.concatenate([ids for _, ids in best.values()]),
                "score": np.concatenate([scores for scores, _ in best.values()]),
            }
        )

    for batch in batches:
        lengths = batch["embedding"].map(lambda e: -1 if e is None else len(e)).to_numpy()
        for length, asked in by_length.items():
            rows = np.nonzero(lengths == length)[0]
            if not len(rows):
                continue
            mat = np.vstack(batch["embedding"].iloc[rows].to_list()).astype(np.float64)
            norms = np.linalg.norm(mat, axis=1)
            rows, mat, norms = rows[norms > 0], mat[norms > 0], norms[norms > 0]
            if not len(rows):
                continue
            log_ids = batch["log_id"].to_numpy()[rows]
            step = max(1, SCORES_AT_ONCE // len(rows))
            for start in range(0, len(asked), step):
                some = asked[start : start + step]
                q = np.vstack([qvecs[j] for j in some])
                scores = (q @ mat.T) / np.outer(np.linalg.norm(q, axis=1), norms)
                for own, j in zip(scores, some):
                    ids = log_ids
                    if j in best:
                        before, before_ids = best[j]
                        held -= len(before)
                        if len(before) == ks[j]:
                            better = np.nonzero(own >= before[-1])[0]
                            own, ids = own[better], ids[better]
                        own, ids = np.concatenate([before, own]), np.concatenate([before_ids, ids])
                    best[j] = _best_of(own, ids, ks[j])
                    held += len(best[j][0])
                    if held > HELD_HITS:
                        yield winners()
                        best, held = {}, 0
    if best:
        yield winners()


def _rank(hits: DataFrame, ks: DataFrame) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("log_id").asc())
    ranked = hits.join(ks, "query_id").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.col("k")).select("query_id", "rank", "log_id", "score")


def first_ids(logs: DataFrame, no_vector: DataFrame) -> DataFrame:
    """Queries without a vector: the first ``k`` log ids in text order, score 1.0."""
    spark = logs.sparkSession
    max_k = no_vector.agg(F.max("k")).first()[0]
    if not max_k:
        return spark.createDataFrame([], "query_id string, rank int, log_id string, score double, content string")
    firsts = logs.select("log_id", "content").orderBy("log_id").limit(int(max_k))
    w = Window.orderBy("log_id")
    firsts = firsts.withColumn("rank", F.row_number().over(w).cast("int"))
    # Each query asks for ranks 1..k; an equi-join on the rank against the
    # at most max(k) first logs gives its rows.
    wanted = no_vector.select("query_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("rank"))
    return wanted.join(firsts, "rank").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "log_id", F.lit(1.0).alias("score"), "content"
    )


def search_logs(logs: DataFrame, queries: DataFrame, default_k: int = DEFAULT_TOP_K, chunk_size: int = QUERY_CHUNK) -> DataFrame:
    """Exact top-k logs per query by cosine similarity, ranked 1, 2, ..."""
    spark = logs.sparkSession
    ship_python_package(spark)
    uniq = materialize(unique_logs(logs), "unique_logs")
    resolved = resolved_queries(queries, default_k)
    with_vec = resolved.where(F.col("embedding").isNotNull())
    n = with_vec.count()
    chunks = max(1, math.ceil(n / chunk_size))
    hits = None
    for c in range(chunks):
        part = with_vec.where(F.pmod(F.hash("query_id"), F.lit(chunks)) == c) if chunks > 1 else with_vec
        rows = part.collect()
        if not rows:
            continue
        payload = (
            [r["query_id"] for r in rows],
            [np.asarray(r["embedding"], dtype=np.float64) for r in rows],
            [int(r["k"]) for r in rows],
        )
        chunk = spark.sparkContext.broadcast(payload)
        local = uniq.select("log_id", "embedding").mapInPandas(
            lambda it, ch=chunk: _local_top_k(it, ch), HIT_SCHEMA
        )
        hits = local if hits is None else hits.unionByName(local)
    ranked = None
    if hits is not None:
        # The texts are looked up for the hits alone and never pass through Python.
        ranked = _rank(hits, with_vec.select("query_id", "k")).join(uniq.select("log_id", "content"), "log_id").select(*HIT_COLUMNS)
    no_vector = first_ids(uniq, resolved.where(F.col("embedding").isNull()))
    return no_vector if ranked is None else ranked.unionByName(no_vector)


def get_logs(logs: DataFrame, ids: DataFrame) -> DataFrame:
    """Lookup by exact id: score 1.0 and content when found, else an error."""
    uniq = logs.groupBy("log_id").agg(F.first("content").alias("content"), F.lit(True).alias("_found"))
    wanted = ids.select("log_id").distinct()
    joined = wanted.join(uniq, "log_id", "left")
    found = F.col("_found").isNotNull()
    return joined.select(
        "log_id",
        F.when(found, F.lit(1.0)).alias("score"),
        F.when(found, F.col("content")).alias("content"),
        F.when(~found, F.lit(NOT_FOUND)).alias("error"),
    )
