"""A lasting index for vector search over logs.

Logs lie in cells of similar vectors, and the cells form a tree.  New logs are
added without touching the others: each goes down the tree to the nearest
cell.  A cell that grows too large is split into smaller ones below it, whose
centres come from a bounded number of its logs; only its own logs move.

A search goes down the same tree and, on every level, keeps the cells nearest
to the query that together hold enough logs.  So it always finds as many logs
as it is asked for, if there are that many.

Logs are written before the cells that they lie in, and a reader only sees
logs of known cells, so a run that stops halfway leaves the index as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.search import unique_logs
from marketlens.sources.stored import materialize, path_exists

# A cell with more logs is split, into this many cells, with centres from about so many of its logs.
CELL_LOGS = 500
SPLIT_INTO = 16
SPLIT_SAMPLE = 4000

ROOT = "root"
CELL_SCHEMA = "cell string, parent string, level int, centre array<double>"
ENTRY_SCHEMA = "log_id string, vector array<double>, cell string"


def unit(vector: Column) -> Column:
    """The vector scaled to length one; null for a null or zero vector and one with a null or non-finite part."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x))
    return F.when((length > 0) & (length < float("inf")), F.transform(parts, lambda x: x / length))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, f"{path}/cells", CELL_SCHEMA)


def _leaves(cells: DataFrame) -> DataFrame:
    """The cells that hold logs: those, or the root, that no other cell lies below."""
    root = cells.sparkSession.createDataFrame([(ROOT,)], "cell string")
    return cells.select("cell").union(root).join(cells.select(F.col("parent").alias("cell")).distinct(), "cell", "left_anti")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """The indexed logs, each in its cell."""
    return _read(spark, f"{path}/entries", ENTRY_SCHEMA).join(_leaves(read_cells(spark, path)), "cell", "left_semi").select("log_id", "vector", "cell")


def _go_down(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Move entries from the cells they are in to the nearest cells at the ends of the tree."""
    below = cells.groupBy(F.col("parent").alias("cell"), "level").agg(F.collect_list(F.struct("cell", "centre")).alias("cells"))
    depth = cells.agg(F.max("level")).first()[0] or 0
    for level in range(1, depth + 1):
        # Equally near cells are told apart by name, so that the way down never depends on their order.
        near = F.transform("cells", lambda c: F.struct(_dot(F.col("vector"), c["centre"]).alias("near"), c["cell"].alias("cell")))
        here = below.where(F.col("level") == level).drop("level")
        entries = entries.join(here, "cell", "left").select("log_id", "vector", F.coalesce(F.array_max(near)["cell"], F.col("cell")).alias("cell"))
    return entries


def _split_centres(into: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the centres of the cells below one cell, by a few rounds of spherical k-means."""

    def centres(logs: pd.DataFrame) -> pd.DataFrame:
        vectors = np.unique(np.array(logs.sort_values("log_id")["vector"].tolist()), axis=0)
        found = vectors[np.random.default_rng(42).permutation(len(vectors))[:into]]
        for _ in range(8):
            nearest = (vectors @ found.T).argmax(axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(found))])
            length = np.linalg.norm(sums, axis=1)
            found = sums[length > 0] / length[length > 0, None]
        if len(found) < 2:  # equal vectors cannot be told apart
            found = found[:0]
        cell, level = logs["cell"].iloc[0], int(logs["level"].iloc[0])
        return pd.DataFrame({"parent": cell, "level": level + 1, "number": range(len(found)), "centre": pd.Series(list(found), dtype=object)})

    return centres


def _split_large_cells(spark: SparkSession, path: str) -> bool:
    """Split every cell with too many logs once; returns whether there was one that could be split."""
    cells, entries = read_cells(spark, path), read_entries(spark, path)
    levels = cells.select("cell", "level").union(spark.createDataFrame([(ROOT, 0)], "cell string, level int"))
    large = materialize(entries.groupBy("cell").count().where(F.col("count") > CELL_LOGS).join(levels, "cell"), "large_cells")
    if large.isEmpty():
        return False
    moving = materialize(entries.join(large, "cell"), "moving_logs")
    share = F.ceil(F.col("count") / SPLIT_SAMPLE)
    sample = moving.where(F.pmod(F.xxhash64("log_id"), share) == 0)
    found = sample.groupBy("cell").applyInPandas(_split_centres(SPLIT_INTO), "parent string, level int, number int, centre array<double>")
    name = F.concat_ws("-", F.lit(uuid.uuid4().hex[:12]), F.xxhash64("parent"), "number")
    fresh = materialize(found.select(name.alias("cell"), "parent", "level", "centre"), "new_cells")
    if fresh.isEmpty():
        return False
    split = moving.select("log_id", "vector", "cell").join(fresh.select(F.col("parent").alias("cell")).distinct(), "cell", "left_semi")
    _go_down(split, fresh).repartitionByRange("cell").sortWithinPartitions("cell").write.mode("append").parquet(f"{path}/entries")
    fresh.write.mode("append").parquet(f"{path}/cells")
    return True


def add_logs(logs: DataFrame, path: str) -> None:
    """Add the logs that the index at ``path`` lacks; logs without a usable vector have no place in it.

    All vectors of an index have the same length.
    """
    spark = logs.sparkSession
    vectors = unique_logs(logs).select("log_id", unit(F.col("embedding")).alias("vector")).where(F.col("vector").isNotNull())
    fresh = vectors.join(read_entries(spark, path).select("log_id"), "log_id", "left_anti")
    fresh = materialize(fresh.withColumn("cell", F.lit(ROOT)), "new_logs")
    if not fresh.isEmpty():
        _go_down(fresh, read_cells(spark, path)).write.mode("append").parquet(f"{path}/entries")
    while _split_large_cells(spark, path):
        pass


def search(queries: DataFrame, path: str, share: float = 0.1) -> DataFrame:
    """The k indexed logs nearest to each query (query_id, vector, k), as (query_id, k, log_id, score).

    The cells that a query reads hold at least k logs and ``share`` of all.
    """
    spark = queries.sparkSession
    cells, entries = read_cells(spark, path), read_entries(spark, path)
    sizes = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).persist()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    depth = cells.agg(F.max("level")).first()[0] or 0
    # Size of each cell with all that lies below it, from the ends of the tree upwards.
    held = sizes
    for level in range(depth, 0, -1):
        here = cells.where(F.col("level") == level).join(held, "cell")
        held = held.union(here.groupBy(F.col("parent").alias("cell")).agg(F.sum("size").alias("size")))
    held = cells.join(held, "cell").persist()

    enough = F.greatest(F.col("k"), F.ceil(F.lit(share * total)))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("near"), "cell")
    earlier = nearest.rowsBetween(Window.unboundedPreceding, -1)
    way = queries.select("query_id", "vector", "k", F.lit(ROOT).alias("cell"), F.lit(0.0).alias("near"), F.lit(total).alias("size"))
    for level in range(1, depth + 1):
        below = held.where(F.col("level") == level).select(F.col("parent").alias("cell"), F.col("cell").alias("lower"), "centre", F.col("size").alias("held"))
        step = way.join(below, "cell", "left").select(
            "query_id", "vector", "k", F.coalesce("lower", "cell").alias("cell"), F.coalesce("held", "size").alias("size"),
            F.when(F.col("lower").isNull(), F.col("near")).otherwise(_dot(F.col("vector"), F.col("centre"))).alias("near"),
        )
        way = step.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).where(F.col("before") < enough).drop("before")

    def best(asked: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        """The best logs of one cell for each query that reads it."""
        if asked.empty or logs.empty:
            return pd.DataFrame(columns=["query_id", "k", "log_id", "score"])
        logs = logs.sort_values("log_id", ignore_index=True)
        scores = np.array(asked["vector"].tolist()) @ np.array(logs["vector"].tolist()).T
        found = []
        for query_id, k, row in zip(asked["query_id"], asked["k"], scores):
            top = np.argsort(-row, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query_id, "k": k, "log_id": logs["log_id"].to_numpy()[top], "score": row[top]}))
        return pd.concat(found)

    read = way.select("query_id", "vector", "k", "cell")
    hits = read.groupBy("cell").cogroup(entries.groupBy("cell")).applyInPandas(best, "query_id string, k int, log_id string, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "log_id")
    return hits.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= F.col("k"))
