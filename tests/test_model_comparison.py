"""Candidate estimators, model versions over time, and the trend forecast."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import functions as F

from marketlens.operators import candles
from marketlens.plans import collection, evaluation, forecast
from marketlens.plans.sql import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_model_drift_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key = ["provider", "product_id", "model_version"]
    assert assert_same(evaluation.model_drift(spark, data_dir), data_dir, reference_sql("model_drift"), key) > 0


def test_best_candidate_validates_best_and_unknown_hyperparameters_fail(spark, sf001):
    candidates = [
        evaluation.Candidate("stump", DecisionTreeClassifier(), {"maxDepth": 1}),
        evaluation.Candidate("regression", LogisticRegression(), {"maxIter": 20}),
        evaluation.Candidate("same_regression", LogisticRegression(), {"maxIter": 20}),
    ]
    rows = evaluation.compare_estimators(spark, sf001, candidates).collect()
    products = {(r["provider"], r["product_id"]) for r in rows}
    assert products and len(rows) == 3 * len(products)
    for product in products:
        own = {r["candidate"]: r for r in rows if (r["provider"], r["product_id"]) == product}
        best = [name for name in own if own[name]["best"]]
        aucs = [own[c.name]["val_auc"] for c in candidates]
        first = 0 if aucs[0] is None else aucs.index(max(aucs))
        assert best == [candidates[first].name]
    with pytest.raises(Exception, match="numTrees"):
        evaluation.compare_estimators(spark, sf001, [evaluation.Candidate("stump", DecisionTreeClassifier(), {"numTrees": 3})])


def test_trend_forecast_scores_every_product(spark, sf001):
    rows = forecast.trend_forecast(spark, sf001).collect()
    cleaned = candles.clean_candles(spark.read.parquet(f"{sf001}/exchange_candles.parquet")).where(F.col("start") < candles.DEFAULT_AS_OF)
    counts = {tuple(r)[:2]: r["count"] for r in cleaned.groupBy("provider", "product_id").count().collect()}
    assert {(r["provider"], r["product_id"]): r["training_samples"] + r["validation_samples"] + 1 for r in rows} == counts
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_long_gap_gives_every_hour(spark):
    hours = 25_003
    cleaned = spark.createDataFrame([("H", "A-B", 1800), ("H", "A-B", hours * 3600), ("H", "C-D", 0)], "provider string, product_id string, start long")
    found = [r["start"] for r in candles.candle_gaps(cleaned).orderBy("start").collect()]
    assert found == [h * 3600 for h in range(1, hours)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_position_totals_sum_the_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key = ["message_id", "pos"]
    orders = collection.order_samples(spark, data_dir).join(collection.map_label(spark, data_dir).select(*key, "side"), key)
    sums = {}
    for r in orders.collect():
        total = sums.setdefault((r["provider"], r["product_id"]), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
        total[0] += 1
        total[5] += r["features"][3]
        if r["side"] in ("BUY", "SELL"):
            at = 1 if r["side"] == "BUY" else 3
            total[at] += r["features"][7]
            total[at + 1] += r["features"][1]
    got = {tuple(r)[:2]: list(r)[2:] for r in collection.position_totals(spark, data_dir).collect()}
    assert got.keys() == sums.keys()
    assert all(got[k] == pytest.approx(sums[k]) for k in sums)
