"""Reruns change nothing; streams end with the batch jobs' results."""

import os

import pytest

from marketlens.plans import collection
from marketlens.sources.stored import finished_parts, next_version_path


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_collect_batch_rerun_adds_nothing(spark, sf0001):
    first = _rows(collection.collect_batch(spark, sf0001), ["message_id"])
    stores = collection.collect_stores(spark, sf0001)
    sizes = {k: spark.read.parquet(v).count() for k, v in stores.items() if os.path.exists(v)}
    second = _rows(collection.collect_batch(spark, sf0001), ["message_id"])
    assert first == second
    assert sizes == {k: spark.read.parquet(v).count() for k, v in stores.items() if os.path.exists(v)}
    candles = spark.read.parquet(stores["candles"])
    accepted = collection.flatten_candles(spark, sf0001)
    assert candles.count() == accepted.count()


def _parts(spark, store):
    return sorted(finished_parts(spark, store))


def test_lines_survive_a_stop_between_keys_and_text(spark, tmp_path):
    folder = str(tmp_path / "lines")
    columns = "message_id string, pos int, provider string, product_id string, dataset string, line string"
    rows = [(f"m{i}", i % 3, "P", "A-B", "historical", f"{i},1,2") for i in range(20)]
    collection.append_lines(spark.createDataFrame(rows[:8], columns), folder)
    # What a stopped run leaves: the keys of its lines, but no text.
    keys = spark.createDataFrame(rows[8:12], columns).select("message_id", "pos")
    keys.write.parquet(next_version_path(spark, folder + "/keys"))
    for _ in range(2):
        collection.append_lines(spark.createDataFrame(rows, columns), folder)
        stored = collection.stored_lines(spark, folder).collect()
        assert sorted(r["line"] for r in stored) == sorted(r[-1] for r in rows)
    assert {(r["provider"], r["product_id"], r["dataset"]) for r in stored} == {("P", "A-B", "historical")}
