"""Random forests for all products at once.

The trees of every product grow together, one level in each pass over the
samples.  Tasks count, for parts of a product's rows, how many rows of each
class fall into each value range of each feature in each open node; the counts
of a product's parts are added, and the best split of every node follows from
the sums.  So the number of Spark jobs depends on the depth alone, a product
with very many rows is counted by many tasks, and no model passes through the
driver.
Where one part holds all rows of a product, its counts are the sums, and its task
goes on to the next level at once.

A forest is a table with one row per product, level and block of trees.  Its
arrays list the nodes of the level, tree by tree: ``feature`` (-1 for a leaf),
``threshold`` (rows up to it go left), ``zeros`` and ``ones`` (training rows by
class) and ``gain`` (impurity that the split removes).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.schemas import ORDER_FEATURES
from marketlens.sources.stored import materialize

# Value ranges per feature, cut at the product's own quantiles.
RANGES = 32
# Rows of one product that a task counts or scores at once, and trees whose counts travel together.
PART_ROWS = 20_000
BLOCK_TREES = 25
# A product's value ranges come from all its rows or, if it has more, from about this many, chosen by hash.
RANGE_ROWS = 20_000

FOREST_SCHEMA = (
    "provider string, product_id string, level int, block int, feature array<int>, threshold array<double>, "
    "zeros array<bigint>, ones array<bigint>, gain array<double>"
)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Uniform numbers in [0, 1) from 64-bit values."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return (values ^ (values >> np.uint64(33))) / 2.0**64


def _draws(rows: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """How often each tree draws each row: Poisson numbers with mean 1 that depend on the row's hash alone."""
    chance = _scramble(rows[:, None] ^ (trees[None, :].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.searchsorted(np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720])), chance)


def _nodes(values: np.ndarray, levels: pd.DataFrame, block: int, level: int) -> np.ndarray:
    """The node of ``level`` that each row reaches in each tree of a block, or -1 where it ended before."""
    at = None
    for _, nodes in levels[(levels["block"] == block) & (levels["level"] < level)].sort_values("level").iterrows():
        width = 1 << nodes["level"]
        feature, threshold = np.array(nodes["feature"]), np.array(nodes["threshold"])
        if at is None:
            at = np.zeros((len(values), len(feature)), dtype=np.int64)
        place = np.arange(at.shape[1]) * width + np.maximum(at, 0)
        chosen = feature[place]
        right = np.take_along_axis(values, np.maximum(chosen, 0), axis=1) > threshold[place]
        at = np.where((at < 0) | (chosen < 0), -1, 2 * at + right)
    return at


def tasks_for_groups(spark: SparkSession) -> int:
    """Tasks among which groups are dealt whose work Spark cannot tell from their bytes."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(tasks_for_groups(rows.sparkSession), *keys)


def _in_parts(samples: DataFrame) -> DataFrame:
    """Deal each product's rows into parts of bounded size."""
    sizes = samples.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    dealt = samples.join(sizes, KEY).withColumn("row", F.xxhash64("object_key", "line_no"))
    return dealt.withColumn("part", F.pmod(F.shiftright("row", 20), F.ceil(F.col("rows") / PART_ROWS)))


def _each_part(parts: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of a per-product table, repeated for each part of the product's samples."""
    repeated = parts.select(*KEY, "part").distinct().join(table, KEY)
    # Columns of their own, so that Spark can tell them from those of the samples.
    return repeated.select(*[F.col(name).alias(name) for name in repeated.columns])


def _best_splits(counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature, range and gain of each node's best split; ``counts`` is nodes x features x ranges x classes."""
    left = counts.cumsum(axis=2)[:, :, :-1]
    total = counts[:, :1].sum(axis=2, keepdims=True)
    right = total - left

    def impurity(x: np.ndarray) -> np.ndarray:
        return 2.0 * x[..., 0] * x[..., 1] / np.maximum(x.sum(axis=-1), 1)

    gain = impurity(total) - impurity(left) - impurity(right)
    gain[(left.sum(axis=-1) == 0) | (right.sum(axis=-1) == 0)] = 0
    gain[~tried] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    most = flat[np.arange(len(flat)), best]
    feature, place = np.divmod(best, counts.shape[2] - 1)
    return np.where(most > 1e-9, feature, -1), place, most


def _counter(level: int, trees: int, seed: int):
    """A function that counts a part's rows by open node, feature, value range and class, for each block of trees."""
    size, width = 1 << level, len(ORDER_FEATURES)

    def count(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        limits = known.loc[known["level"] < 0, "cuts"].iloc[0]
        values = np.array(rows["features"].tolist(), dtype=np.float64)
        ranges = np.stack([np.searchsorted(np.unique(limits[k]), values[:, k]) for k in range(width)], axis=1)
        hashes, label = rows["row"].to_numpy().view(np.uint64), rows["label"].to_numpy()
        found = []
        for block, start in enumerate(range(0, trees, BLOCK_TREES)):
            numbers = np.arange(start, min(start + BLOCK_TREES, trees)) + seed * 1_000_003
            times = _draws(hashes, numbers)
            at = _nodes(values, known[known["level"] >= 0], block, level) if level else np.zeros(times.shape, dtype=np.int64)
            cells, sums = [], []
            places = 2 * RANGES * np.arange(width) + 2 * ranges + label[:, None]
            for tree in range(len(numbers)):
                used = np.flatnonzero((at[:, tree] >= 0) & (times[:, tree] > 0))
                cell = at[used, tree][:, None] * (width * RANGES * 2) + places[used]
                counts = np.bincount(cell.ravel(), np.repeat(times[used, tree], width), size * width * RANGES * 2)
                filled = np.flatnonzero(counts)
                cells.append(filled + tree * size * width * RANGES * 2)
                sums.append(counts[filled].astype(np.int64))
            found.append((*[rows[c].iloc[0] for c in KEY], block, np.concatenate(cells), np.concatenate(sums)))
        return pd.DataFrame(found, columns=[*KEY, "block", "cells", "sums"])

    return count


def _splitter(level: int, trees: int, depth: int, seed: int):
    """A function that adds the counts of a product's parts and splits each node of one block of trees."""
    size, width = 1 << level, len(ORDER_FEATURES)
    tries = int(np.ceil(np.sqrt(width)))

    def split(counted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block, limits = int(counted["block"].iloc[0]), known["cuts"].iloc[0]
        here = min(BLOCK_TREES, trees - block * BLOCK_TREES)
        cells, sums = np.concatenate(counted["cells"].tolist()), np.concatenate(counted["sums"].tolist())
        node, once = cells // (width * RANGES * 2), cells // (RANGES * 2) % width == 0  # each row counts once per feature
        classes = np.bincount(2 * node[once] + cells[once] % 2, sums[once], 2 * here * size).reshape(-1, 2).astype(np.int64)
        feature, cut, gain = np.full(here * size, -1), np.zeros(here * size), np.zeros(here * size)
        mixed = np.flatnonzero(classes.min(axis=1) > 0) if level < depth else np.empty(0, dtype=np.int64)
        if len(mixed):
            # Only nodes with rows of both classes can be split.
            at = np.full(here * size, -1)
            at[mixed] = np.arange(len(mixed))
            kept = at[node] >= 0
            dense = at[node[kept]] * (width * RANGES * 2) + cells[kept] % (width * RANGES * 2)
            counts = np.bincount(dense, sums[kept], len(mixed) * width * RANGES * 2).reshape(-1, width, RANGES, 2)
            order = np.random.default_rng([seed, block, level]).random((here * size, width)).argsort(axis=1)[mixed]
            feature[mixed], place, gain[mixed] = _best_splits(counts, (order < tries)[:, :, None].repeat(RANGES - 1, axis=2))
            borders = [np.unique(x) for x in limits]
            cut[mixed] = [borders[f][p] if f >= 0 else 0.0 for f, p in zip(feature[mixed], place)]
        row = [counted[c].iloc[0] for c in KEY] + [level, block, feature, cut, classes[:, 0], classes[:, 1], np.where(feature >= 0, gain, 0.0)]
        return pd.DataFrame([row], columns=[*KEY, "level", "block", "feature", "threshold", "zeros", "ones", "gain"])

    return split


def _whole_forest(trees: int, depth: int, seed: int):
    """A function that grows all levels of a forest from rows that are in one part, by the same two steps."""

    def grow(rows: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=[*KEY, "level", "block", "feature", "threshold", "zeros", "ones", "gain"])
        forest, known = [], limits.assign(level=-1, block=-1)
        for level in range(depth + 1):
            counted, split = _counter(level, trees, seed)(rows, known), _splitter(level, trees, depth, seed)
            grown = [split(counts, limits) for _, counts in counted.groupby("block")]
            forest += grown
            known = pd.concat([known, *[x[["level", "block", "feature", "threshold"]] for x in grown]], ignore_index=True)
        return pd.concat(forest, ignore_index=True)

    return grow


def train_forests(samples: DataFrame, trees: int = 100, depth: int = 6, seed: int = 42) -> DataFrame:
    """A forest for every product of ``samples``.

    Each split tries three of the eight features, and each tree draws its
    rows by their hash, so the same rows always give the same forest.
    """
    shares = F.array(*[F.lit(k / RANGES) for k in range(1, RANGES)])
    cuts = F.array(*[F.percentile(F.col("features")[k], shares) for k in range(len(ORDER_FEATURES))])
    parts = materialize(_in_parts(samples).select(*KEY, "rows", "part", "row", "label", "features"), "training_parts")
    chosen = parts.where(F.pmod("row", F.ceil(F.col("rows") / RANGE_ROWS)) == 0)
    limits = materialize(chosen.groupBy(*KEY).agg(cuts.alias("cuts")), "feature_ranges")
    few = F.col("rows") <= PART_ROWS
    # Dealt to a fixed number of tasks: few bytes make much work here, which Spark would put together by their size.
    whole = _dealt(parts.where(few), *KEY).groupBy(*KEY).cogroup(_dealt(limits, *KEY).groupBy(*KEY)).applyInPandas(
        _whole_forest(trees, depth, seed), FOREST_SCHEMA
    )
    small = materialize(whole, "small_forests")
    parts = parts.where(~few)
    if parts.isEmpty():
        return small
    limits = limits.join(parts.select(*KEY).distinct(), KEY, "left_semi")
    blocks = F.sequence(F.lit(0), F.lit((trees - 1) // BLOCK_TREES))
    by_block = limits.select(*KEY, "cuts", F.explode(blocks).alias("block"))
    forest = samples.sparkSession.createDataFrame([], FOREST_SCHEMA)
    for level in range(depth + 1):
        grown_so_far = forest.select(*KEY, "level", "block", "feature", "threshold")
        known = limits.withColumn("level", F.lit(-1)).unionByName(grown_so_far, allowMissingColumns=True)
        part = [*KEY, "part"]
        counted = parts.groupBy(*part).cogroup(_each_part(parts, known).groupBy(*part)).applyInPandas(
            _counter(level, trees, seed), "provider string, product_id string, block int, cells array<bigint>, sums array<bigint>"
        )
        grown = counted.groupBy(*KEY, "block").cogroup(by_block.groupBy(*KEY, "block")).applyInPandas(
            _splitter(level, trees, depth, seed), FOREST_SCHEMA
        )
        forest = forest.unionByName(materialize(grown, f"level_{level}"))
    return forest.unionByName(small)


def score_forests(samples: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``score``, the class-1 probability by the product's own forest; products without one are left out."""
    columns = [c for c in samples.columns if c not in ("features", "rows", "row", "part", "score")]
    parts = _in_parts(samples.join(forests.select(*KEY).distinct(), KEY, "left_semi"))
    group = [*KEY, "part"]

    def score(rows: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows[columns].assign(score=pd.Series(dtype=float))
        values = np.array(rows["features"].tolist(), dtype=np.float64)
        total, trees = np.zeros(len(rows)), 0
        for block, nodes in levels.groupby("block"):
            at = None
            for _, row in nodes.sort_values("level").iterrows():
                feature, threshold = np.array(row["feature"]), np.array(row["threshold"])
                zeros, ones = np.array(row["zeros"], dtype=float), np.array(row["ones"], dtype=float)
                if at is None:
                    at = np.zeros((len(rows), len(feature)), dtype=np.int64)
                    trees += len(feature)
                place = np.arange(at.shape[1]) * (1 << int(row["level"])) + np.maximum(at, 0)
                chosen = feature[place]
                share = ones / np.maximum(zeros + ones, 1)
                total += np.where((at >= 0) & (chosen < 0), share[place], 0.0).sum(axis=1)
                right = np.take_along_axis(values, np.maximum(chosen, 0), axis=1) > threshold[place]
                at = np.where((at < 0) | (chosen < 0), -1, 2 * at + right)
        return rows[columns].assign(score=total / trees)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in samples.select(columns).dtypes) + ", score double"
    levels = _each_part(parts, forests.select(*KEY, "level", "block", "feature", "threshold", "zeros", "ones"))
    return _dealt(parts, *group).groupBy(*group).cogroup(_dealt(levels, *group).groupBy(*group)).applyInPandas(score, schema)


def forest_importances(forests: DataFrame) -> DataFrame:
    """Each feature's share of the impurity that a product's splits remove; all 0 in a forest without splits."""
    splits = forests.select(*KEY, F.explode(F.arrays_zip("feature", "gain")).alias("s")).select(*KEY, "s.*")
    gains = splits.groupBy(*KEY, "feature").agg(F.sum("gain").alias("gain"))
    named = F.array(*[F.struct(F.lit(k).alias("number"), F.lit(name).alias("feature_name")) for k, name in enumerate(ORDER_FEATURES)])
    every = forests.select(*KEY).distinct().select(*KEY, F.explode(named).alias("f")).select(*KEY, "f.*")
    total = gains.groupBy(*KEY).agg(F.sum("gain").alias("total"))
    return (
        every.join(gains.withColumnRenamed("feature", "number"), [*KEY, "number"], "left")
        .join(total, KEY)
        .select(
            *KEY, (F.col("number") + 1).alias("feature"), "feature_name",
            F.coalesce(F.try_divide("gain", "total"), F.lit(0.0)).alias("importance"),
        )
    )
