"""Training and scoring of products with one class, without training rows, and of empty tables; all samples are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans import bucket, collection, learning
from marketlens.sources.stored import read_versioned
from marketlens.sources.tables import table_path

LINES = "object_key string, line_no int, line string, last_modified timestamp"


def lines_of(product, dataset, labels, pick):
    """Lines whose first feature tells the label, but for some noise."""
    key = f"TEST/{product}/{dataset}/2025-06-01-00-00-00.libsvm"
    for number, label in enumerate(labels, 1):
        first = label * 2 + pick.random() * 2.5
        yield key, number, f"{label} 1:{first:.4f} 2:{pick.random():.4f} 8:1", dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick, path = random.Random(3), str(tmp_path_factory.mktemp("products"))
    mixed = [pick.randrange(2) for _ in range(400)]
    rows = [
        *lines_of("BOTH", "train", mixed, pick), *lines_of("BOTH", "validation", mixed[:150], pick),
        *lines_of("ZERO", "train", [0] * 30, pick), *lines_of("ZERO", "validation", [0, 1, 1], pick),
        *lines_of("ONE", "train", [1] * 30, pick), *lines_of("LATE", "validation", [0, 1], pick),
    ]
    rows.append(("TEST/BOTH/train/2025-06-01-00-00-00.libsvm", 9999, "2 5:1", dt.datetime(2025, 6, 1)))
    spark.createDataFrame(rows, LINES).write.parquet(table_path(path, "bucket_lines"))
    return path


def by_product(frame):
    return {r["product_id"]: r for r in frame.collect()}


def test_every_product_with_training_rows_gets_a_model(spark, folder):
    forests = by_product(learning.train_random_forest(spark, folder))
    assert set(forests) == {"BOTH", "ZERO", "ONE"}
    assert forests["BOTH"]["val_auc"] >= 0.7 and forests["ZERO"]["val_auc"] == 0.5 and forests["ONE"]["val_auc"] is None
    assert (forests["BOTH"]["training_samples"], forests["BOTH"]["validation_samples"]) == (400, 150)
    report = by_product(learning.train_models_job(spark, folder))
    assert report["ZERO"]["train_accuracy"] == 1.0 and report["ONE"]["train_accuracy"] == 1.0
    assert tuple(report["ZERO"]["confusion_matrix"]) == (0, 1, 0, 2)
    assert report["BOTH"]["val_auc"] == pytest.approx(forests["BOTH"]["val_auc"])


def test_products_without_a_model_are_listed(spark, folder):
    scores = learning.score_samples(spark, folder)
    assert {r["product_id"]: r["n"] for r in scores.groupBy("product_id").agg(F.count("score").alias("n")).collect()} == {
        "BOTH": 550, "ZERO": 33, "ONE": 30,
    }
    assert {r["score"] for r in scores.where("product_id = 'ZERO'").collect()} == {0.0}
    stores = learning.model_stores(spark, folder)
    listed = read_versioned(spark, stores["unscored"], spark.createDataFrame([], "provider string, product_id string").schema)
    assert [tuple(r) for r in listed.collect()] == [("TEST", "LATE")]
    assert set(by_product(learning.predict_models_job(spark, folder))) == {"BOTH", "ZERO"}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], LINES).write.parquet(table_path(str(tmp_path), "bucket_lines"))
    for job in (learning.train_random_forest, learning.train_models_job, learning.score_samples, learning.predict_models_job):
        assert job(spark, str(tmp_path)).collect() == []


def test_profile_counts_features_of_all_lines(spark, folder):
    profile = by_product(bucket.dataset_profile(spark, folder))
    assert profile["BOTH"]["feature_count"] == 8 and profile["BOTH"]["training_samples"] == 400
    assert (profile["LATE"]["training_samples"], profile["LATE"]["validation_samples"]) == (0, 2)


def test_numbers_are_no_names(spark, tmp_path):
    """Bodies made up here, with keys of the wrong type."""
    bodies = [
        '{"provider": 1, "product_id": "x", "correlation_id": "c", "candle_sticks": [{"start": 1}]}',
        '{"provider": "P", "product_id": "x", "correlation_id": {"a": 1}, "data_collection_type": true}',
        '{"provider": "P", "product_id": null}', "[1]", "",
    ]
    now = dt.datetime(2025, 6, 1)
    rows = [(f"m{k}", now, now, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "message_id string, sent_at timestamp, received_at timestamp, body string")
    table.write.parquet(table_path(str(tmp_path), "collect_messages"))
    decoded = {r["message_id"]: r for r in collection.decode_messages(spark, str(tmp_path)).collect()}
    assert (decoded["m0"]["provider"], decoded["m0"]["product_id"], decoded["m0"]["n_candles"]) == (None, "x", 1)
    assert decoded["m1"]["correlation_id"] is None and decoded["m1"]["data_collection_type"] is None
    assert not decoded["m3"]["parsed"] and not decoded["m4"]["parsed"]
    groups = {r["message_id"]: r["group_key"] for r in collection.dedup_messages(spark, str(tmp_path)).collect()}
    assert groups == {"m0": None, "m1": "P/x", "m2": None, "m3": None, "m4": None}
