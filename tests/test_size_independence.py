"""Results must not depend on how large a table is or how it is stored."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from marketlens.operators.metrics import roc_auc, roc_auc_approx
from marketlens.operators.sequence import sequence_within_group
from marketlens.sources.stored import next_version_path, write_versioned


def test_numbering_over_many_wide_rows(spark):
    rows = spark.range(600_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("o"), F.repeat(F.md5(F.col("id").cast("string")), 8).alias("body"),
    )
    got = sequence_within_group(rows, "g", ["o"]).select("g", "o", "seq").toPandas()
    assert len(got) == 600_000
    got = got.sort_values(["g", "o"])
    assert (got["seq"] == got.groupby("g").cumcount() + 1).all()


def test_auc_over_many_skewed_scores(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 300_000)
    # Made-up scores, nearly all of them crowded near zero.
    score = rng.random(300_000) ** 12 * (1 + label)
    ranks = pd.Series(score).rank().to_numpy()
    pos = label.sum()
    exact = (ranks[label == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(label) - pos))
    scored = spark.createDataFrame(pd.DataFrame({"k": "a", "score": score, "label": label}))
    assert abs(roc_auc(scored, ["k"]).first()["auc"] - exact) < 1e-9
    assert abs(roc_auc_approx(scored, ["k"]).first()["auc"] / exact - 1) < 0.02


def test_a_stopped_write_does_not_block_the_next(spark, tmp_path):
    path = str(tmp_path / "table")
    os.makedirs(next_version_path(spark, path))  # what a job stopped halfway leaves behind
    write_versioned(spark.range(3), path)
    write_versioned(spark.range(4), path)
    assert next_version_path(spark, path).endswith("version=000004")
