"""Forests of all products at once; the samples are made up."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forests
from marketlens.operators.metrics import roc_auc
from marketlens.session import ship_python_package

COLUMNS = "object_key string, line_no int, provider string, product_id string, dataset string, label int, features array<double>"


def rows_of(product, n, pick, dataset="train", flip=0.05):
    for k in range(n):
        values = [pick.gauss(0, 1) for _ in range(7)] + [3.0]
        label = int((values[0] > 0) != (values[2] > 0.5))  # needs two levels
        yield f"{product}/{dataset}", k, "TEST", product, dataset, label ^ (pick.random() < flip), values


@pytest.fixture(scope="module")
def samples(spark):
    ship_python_package(spark)
    pick = random.Random(8)
    rows = [row for n, product in ((1500, "BIG"), (400, "SMALL")) for d in ("train", "validation") for row in rows_of(product, n, pick, d)]
    rows += [("ONE/train", k, "TEST", "ONE", "train", 1, [1.0] * 8) for k in range(5)] + [("NEW/v", 0, "TEST", "NEW", "validation", 0, [0.0] * 8)]
    return spark.createDataFrame(rows, COLUMNS).cache()


def test_forests_learn_and_ignore_the_layout(spark, samples, monkeypatch):
    train = samples.where("dataset = 'train'")
    forest = forests.train_forests(train, trees=30, depth=4)
    scored = forests.score_forests(samples, forest)
    assert scored.count() == samples.count() - 1  # NEW has no forest
    found = {(r["product_id"], r["dataset"]): r["auc"] for r in roc_auc(scored, ["product_id", "dataset"]).collect()}
    assert found["BIG", "validation"] > 0.85 and found["SMALL", "validation"] > 0.75
    assert {r["score"] for r in scored.where("product_id = 'ONE'").collect()} == {1.0}
    # Rows in another order and in more parts give the same forest.
    monkeypatch.setattr(forests, "PART_ROWS", 300)
    again = forests.train_forests(train.repartition(7), trees=30, depth=4)
    key = ["product_id", "level", "block"]
    assert sorted(map(tuple, forest.orderBy(*key).collect())) == sorted(map(tuple, again.orderBy(*key).collect()))
    scores = {(r["object_key"], r["line_no"]): r["score"] for r in scored.collect()}
    parts = {(r["object_key"], r["line_no"]): r["score"] for r in forests.score_forests(samples, again).collect()}
    assert scores == parts


def test_importances_name_the_features_that_matter(spark, samples):
    forest = forests.train_forests(samples.where("dataset = 'train'"), trees=20, depth=4)
    found = {(r["product_id"], r["feature"]): r["importance"] for r in forests.forest_importances(forest).collect()}
    big = [found["BIG", k] for k in range(1, 9)]
    assert sum(big) == pytest.approx(1) and big[7] == 0 and big[0] + big[2] > 0.6
    assert all(found["ONE", k] == 0 for k in range(1, 9))


def test_root_split_equals_trying_all_cuts(spark, samples):
    import numpy as np

    counts = np.array([[[[5, 0], [4, 1], [0, 6], [1, 3]], [[3, 3], [3, 2], [2, 3], [2, 2]]]])
    feature, place, gain = forests._best_splits(counts, np.ones((1, 2, 3), dtype=bool))

    def impurity(zeros, ones):
        return 2 * zeros * ones / (zeros + ones)

    best = max(
        (impurity(10, 10) - impurity(*counts[0, f, : p + 1].sum(axis=0)) - impurity(*counts[0, f, p + 1 :].sum(axis=0)), -f, -p)
        for f in range(2) for p in range(3)
    )
    assert (gain[0], -feature[0], -place[0]) == pytest.approx(best)


def test_work_of_small_tables_is_spread_over_tasks(spark, samples):
    forest = forests.train_forests(samples.where("dataset = 'train'"), trees=2, depth=1)
    assert forests.score_forests(samples, forest).rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
