"""Models fitted side by side, each with its own hyperparameters; the samples are made up."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import grouped_models as grouped
from marketlens.operators import metrics, models
from marketlens.plans import evaluation, learning, tasks
from marketlens.session import ship_python_package
from tests.test_forests import COLUMNS, rows_of

KINDS = [models.RANDOM_FOREST, models.BOOSTED_TREES, grouped.LOGISTIC_REGRESSION]


def jobs_of(spark, name, run):
    spark.sparkContext.setJobGroup(name, name)
    try:
        found = run()
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def write_lines(spark, folder, products):
    """Made-up LIBSVM lines of ``products`` products, as stored in the bucket."""
    pick = random.Random(4)
    rows = [
        (f"TEST/A{k:03d}-EUR/{r[4]}/part.libsvm", r[1], f"{r[5]} " + " ".join(f"{n}:{v}" for n, v in enumerate(r[6], 1)))
        for k in range(products) for d in ("train", "validation") for r in rows_of("A", 60, pick, d)
    ]
    lines = spark.createDataFrame(rows, "object_key string, line_no int, line string")
    lines.withColumn("last_modified", F.timestamp_seconds(F.lit(1751000000))).write.parquet(f"{folder}/bucket_lines.parquet")


@pytest.mark.parametrize("train, rows", [
    (learning.train_per_product, 1), (learning.train_boosted_trees, 1), (evaluation.compare_estimators, 3),
])
def test_jobs_do_not_grow_with_the_products(spark, tmp_path, train, rows):
    write_lines(spark, tmp_path, 40)
    found, jobs = jobs_of(spark, train.__name__, lambda: train(spark, str(tmp_path)).collect())
    assert len(found) == 40 * rows and jobs < 80


def write_tasks(spark, source, folder, products):
    """Made-up tasks: two models of each product, and a prediction with it."""
    template = spark.read.parquet(f"{source}/task_messages.parquet")
    train, predict = {"action": "train", "correlation_id": "c"}, {"action": "predict", "correlation_id": "c"}
    asked = [train, train | {"model_class": "boosted_trees", "hyperparameters": {"max_depth": "3"}}, predict]
    rows = [
        (f"{k}-{n}", json.dumps(task | {"provider": "TEST", "product_id": f"A{k:03d}-EUR"})) for k in range(products) for n, task in enumerate(asked)
    ]
    sent = template.select("sent_at", "received_at").limit(1)
    messages = spark.createDataFrame(rows, "message_id string, body string").crossJoin(sent)
    messages.select(*template.columns).write.parquet(f"{folder}/task_messages.parquet")


@pytest.mark.parametrize("run, rows", [
    (learning.train_requested_models, 2), (tasks.predict_requested_models, 1), (lambda spark, folder: tasks.run_tasks(spark, folder, ""), 3),
], ids=["train", "predict", "run"])
def test_jobs_do_not_grow_with_the_tasks(spark, sf0001, tmp_path, run, rows):
    write_lines(spark, tmp_path, 30)
    write_tasks(spark, sf0001, tmp_path, 30)
    found, jobs = jobs_of(spark, f"tasks {rows}", lambda: run(spark, str(tmp_path)).collect())
    assert len(found) == 30 * rows and jobs < 200
    assert all(r["sample_count"] == 60 and r["auc"] > 0.5 for r in found if "auc" in r)
    assert all(r["items"] == 60 for r in found if "items" in r)


def test_products_too_large_for_a_task_get_equally_good_models(spark, monkeypatch):
    ship_python_package(spark)
    pick = random.Random(6)
    rows = [row for d in ("train", "validation") for row in rows_of("A", 1500, pick, d)]
    samples = spark.createDataFrame(rows, COLUMNS).cache()
    settings = json.dumps({"n_estimators": "25", "max_depth": "4", "learning_rate": "0.3"})
    asked = [(kind, "TEST", "A", kind, settings, True) for kind in KINDS] + [("bad", "TEST", "A", KINDS[0], '{"max_depth": "deep"}', True)]
    requests = spark.createDataFrame(asked, "request string, provider string, product_id string, kind string, settings string, stop_early boolean")
    together = {r["request"]: r for r in grouped.fit_models(samples, requests).collect()}
    monkeypatch.setattr(grouped, "GROUP_ROWS", 1000)
    across = grouped.fit_models(samples, requests)
    validation = samples.where("dataset = 'validation'").crossJoin(requests.select("request"))
    scored = {r["request"]: r["auc"] for r in metrics.roc_auc(grouped.score_models(validation, across.where("error is null")), ["request"]).collect()}
    across = {r["request"]: r for r in across.collect()}
    assert "max_depth" in together.pop("bad")["error"] and "deep" in across.pop("bad")["error"]
    for kind, one in together.items():
        assert one["val_auc"] == pytest.approx(across[kind]["val_auc"], abs=0.03)
        assert scored[kind] == pytest.approx(across[kind]["val_auc"], abs=1e-9)
        assert one["val_auc"] > (0.6 if kind == grouped.LOGISTIC_REGRESSION else 0.85)
    boosted = together[models.BOOSTED_TREES]
    assert boosted["rounds"] - boosted["best_iteration"] == 10 or boosted["rounds"] == 25
    assert len(boosted["roots"]) == boosted["best_iteration"]


def test_regression_finds_a_plane_despite_outliers():
    rng = np.random.default_rng(2)
    values = rng.standard_normal((400, 8)) * np.where(rng.random((400, 1)) < 0.02, 50, 1)  # made-up rows, a few far out
    label = (values @ np.arange(1, 9) > 1).astype(float)
    score = grouped.scores(values, grouped.LOGISTIC_REGRESSION, grouped._fit_regression(values, label))
    assert grouped._auc(label, score) > 0.995
