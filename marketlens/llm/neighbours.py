"""Approximate nearest neighbours by collision-counting hashing.

Each hash function projects a vector onto one random line, and an index
holds the vectors of a block sorted along every line.  A query opens a window
around its own projection on each line.  Vectors that fall into enough
windows are verified by their exact distance.  If too few are found, all
windows are widened (virtual rehashing), with no second index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.stored import materialize

BLOCK_ROWS = 2048
QUERY_ROWS = 512


class CollisionIndex:
    """The vectors of one block, sorted along ``lines`` random projections."""

    def __init__(self, vectors: np.ndarray, lines: int, seed: int = 7):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((lines, vectors.shape[1]))
        # One unit fits all vectors of a block, whatever their scale.
        projected = vectors @ self.lines.T
        self.unit = max(float(projected.std(axis=0).mean()), 1e-300)
        self.order = np.argsort(projected, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def search(self, queries: np.ndarray, k: int, threshold: float, verify: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, distances) of the verified vectors of each query.

        Windows widen until ``verify`` vectors have collided on the share
        ``threshold`` of the lines, or the windows hold the whole block.
        """
        lines, rows = self.order.shape
        needed, least = math.ceil(threshold * lines), min(rows, max(k, verify))
        projected = queries @ self.lines.T
        radii = self.unit * 0.1 * 1.15 ** np.arange(32)
        low = np.stack([np.searchsorted(s, projected[:, j, None] - radii) for j, s in enumerate(self.sorted)], axis=2)
        high = np.stack([np.searchsorted(s, projected[:, j, None] + radii, "right") for j, s in enumerate(self.sorted)], axis=2)
        level = 0
        for query, begin, end in zip(queries, low, high):
            # Queries need windows of similar width, so the search begins a little below the last one's.
            level = max(0, level - 2)
            windows = [order[a:b] for order, a, b in zip(self.order, begin[level], end[level])]
            counts = np.bincount(np.concatenate(windows), minlength=rows)
            while np.count_nonzero(counts >= needed) < least and level + 1 < len(radii):
                level += 1  # the wider windows add a piece on either side
                left = [order[a:b] for order, a, b in zip(self.order, begin[level], begin[level - 1])]
                right = [order[a:b] for order, a, b in zip(self.order, end[level - 1], end[level])]
                counts += np.bincount(np.concatenate(left + right), minlength=rows)
            found = np.flatnonzero(counts >= needed)
            if len(found) < least:
                found = np.arange(rows)
            yield found, np.sqrt(np.square(self.vectors[found] - query).sum(axis=1))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, lines: int = 96, threshold: float = 0.8, verify: int = 300
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row that satisfies ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance
    in double precision, with ties to the smaller vec_id.  A query is no
    candidate of its own.  Unusable vectors take no part, and vectors are
    only compared with those of the same length.  Every row is indexed: rows
    are dealt into blocks of about ``BLOCK_ROWS`` and queries into chunks of
    about ``QUERY_ROWS``, and each pair of them is one bounded group.  In each
    block, ``verify`` vectors at least are verified.
    """
    clean = materialize(
        vectors.select(
            F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
        ).where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))),
        "vectors",
    )
    total, asking = clean.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, chunks = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))
    dealt = clean.withColumn("size", F.size("embedding")).withColumn("deal", F.xxhash64("vec_id"))
    keys = ["size", "block", "chunk"]
    stored = dealt.withColumn("block", F.pmod("deal", F.lit(blocks))).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )
    asked = (
        dealt.where("asks")
        .withColumn("chunk", F.pmod(F.shiftright("deal", 32), F.lit(chunks)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    )

    def search(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(chunk):
            block = block.sort_values("vec_id", kind="stable")
            ids = block["vec_id"].to_numpy()
            index = CollisionIndex(np.stack(block["embedding"].to_list()), lines)
            wanted = np.stack(chunk["embedding"].to_list())
            for query, (rows, distance) in zip(chunk["vec_id"], index.search(wanted, k + 1, threshold, verify)):
                rows, distance = rows[ids[rows] != query], distance[ids[rows] != query]
                best = np.lexsort((ids[rows], distance))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows[best]], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = (
        stored.select(*keys, "vec_id", "embedding")
        .groupBy(*keys)
        .cogroup(asked.select(*keys, "vec_id", "embedding").groupBy(*keys))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
