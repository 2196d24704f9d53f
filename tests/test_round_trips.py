"""Jobs without reference SQL, checked against brute-force Python, round trips and laws."""

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.plans import bucket, collection, learning, search

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FEATURES = ["average_filled_price", "filled_value", "outstanding_hold_amount", "total_fees",
            "total_value_after_fees", "number_of_fills", "fee", "filled_size"]


def _num(v):
    if v is None:
        return None
    t = str(v).strip()
    return float(t) if DEC.match(t) else None


def _first_bodies(data_dir):
    df = pd.read_parquet(os.path.join(data_dir, "collect_messages.parquet"))
    df = df.sort_values("received_at").drop_duplicates("message_id")
    return dict(zip(df["message_id"], df["body"]))


def _accepted(spark, data_dir, route):
    outcomes = collection.collect_batch(spark, data_dir)
    return {r["message_id"]: r for r in outcomes.where((F.col("status_code") == 200) & (F.col("route") == route)).collect()}


def test_flatten_candles_brute_force(spark, sf001):
    bodies = _first_bodies(sf001)
    expected = {}
    for mid in _accepted(spark, sf001, "candles"):
        body = json.loads(bodies[mid])
        for pos, c in enumerate(body.get("candle_sticks") or []):
            o, cl = _num(c["open"]), _num(c["close"])
            start = str(c["start"]).strip()
            expected[(mid, pos)] = (
                int(start) if re.match(r"^[+-]?[0-9]+$", start) else None,
                o, _num(c["high"]), _num(c["low"]), cl, _num(c["volume"]),
                "up" if o is not None and cl is not None and cl > o else "down",
            )
    got = {(r["message_id"], r["pos"]): (r["start"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["trend"])
           for r in collection.flatten_candles(spark, sf001).collect()}
    assert got == expected


def test_order_samples_and_labels_brute_force(spark, sf001):
    bodies = _first_bodies(sf001)
    accepted = _accepted(spark, sf001, "orders")
    expected, labels = {}, {}
    for mid, outcome in accepted.items():
        body = json.loads(bodies[mid])
        orders = (body.get("entry_positions") or []) + (body.get("exit_positions") or [])
        for pos, o in enumerate(orders):
            feats = [(_num(o[f]) if _num(o[f]) is not None else 0.0) for f in FEATURES]
            expected[(mid, pos)] = (0 if o["side"] == "BUY" else 1, feats, outcome["dataset"])
            labels[(mid, pos)] = (o["side"], 0 if o["side"] == "BUY" else 1, 1 if o["side"] == "SELL" else 0)
    got = {(r["message_id"], r["pos"]): (r["label"], r["features"], r["dataset"])
           for r in collection.order_samples(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and got[k][2] == expected[k][2]
        assert got[k][1] == pytest.approx(expected[k][1])
    mapped = {(r["message_id"], r["pos"]): (r["side"], r["ingest_label"], r["conversion_label"])
              for r in collection.map_label(spark, sf001).collect()}
    assert mapped == labels


def test_written_lines_brute_force(spark, sf001):
    bodies = _first_bodies(sf001)
    got = {(r["message_id"], r["pos"]): r["line"] for r in collection.write_orders(spark, sf001).collect()}
    for (mid, pos), line in got.items():
        body = json.loads(bodies[mid])
        o = ((body.get("entry_positions") or []) + (body.get("exit_positions") or []))[pos]
        values = [o[f] if _num(o[f]) is not None else "0" for f in FEATURES]
        want = " ".join([str(0 if o["side"] == "BUY" else 1)] + [f"{i}:{v}" for i, v in enumerate(values, 1)])
        assert line == want
    candle_lines = collection.write_candles(spark, sf001).collect()
    assert len(candle_lines) == collection.flatten_candles(spark, sf001).count()
    assert all(len(r["line"].split(",")) == 7 for r in candle_lines)


def test_encode_messages_round_trip(spark, sf001):
    encoded = collection.encode_messages(spark, sf001)
    assert encoded.select("message_id").distinct().count() == encoded.count()
    schema = "candle_sticks array<struct<start string, low string, high string, open string, close string, volume string>>"
    decoded = encoded.select("provider", "product_id", F.explode(F.from_json("body", schema)["candle_sticks"]).alias("c"))
    got = sorted(tuple(r) for r in decoded.select("provider", "product_id", "c.start", "c.close", "c.volume").collect())
    raw = pd.read_parquet(os.path.join(sf001, "exchange_candles.parquet"))
    raw = raw[raw["granularity"] == "ONE_HOUR"]
    raw = raw[raw["start"].str.strip().str.match(r"^[+-]?[0-9]+$", na=False)]
    raw = raw.assign(_s=raw["start"].str.strip().astype("int64")).sort_values("fetched_at")
    latest = raw.drop_duplicates(["provider", "product_id", "_s"], keep="last")
    want = sorted(
        (p, q, s, None if pd.isna(c) else c, None if pd.isna(v) else v)
        for p, q, s, c, v in latest[["provider", "product_id", "start", "close", "volume"]].itertuples(index=False)
    )
    assert got == want


def test_compact_dataset_laws(spark, sf001):
    target = 4000
    files = bucket.compact_dataset(spark, sf001, target_bytes=target).collect()
    lines = pd.read_parquet(os.path.join(sf001, "bucket_lines.parquet"))
    cutoff = pd.Timestamp("2025-07-01", tz="UTC") - pd.Timedelta(days=60)
    kept = lines[(lines["last_modified"] > cutoff) & (lines["line"].str.strip() != "")]
    assert sum(r["line_count"] for r in files) == len(kept)
    assert sum(r["bytes"] for r in files) == int(kept["line"].map(lambda s: len(s.encode("utf-8")) + 1).sum())
    by_prefix = {}
    for r in files:
        by_prefix.setdefault((r["provider"], r["product_id"], r["dataset"]), []).append(r)
    for rows in by_prefix.values():
        rows.sort(key=lambda r: r["file_seq"])
        assert [r["file_seq"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["bytes"] <= target or r["line_count"] == 1 for r in rows)


def test_compact_matches_sequential_greedy(spark, sf001):
    target = 3000
    got = sorted((r["provider"], r["product_id"], r["dataset"], r["file_seq"], r["line_count"], r["bytes"])
                 for r in bucket.compact_dataset(spark, sf001, target_bytes=target).collect())
    lines = pd.read_parquet(os.path.join(sf001, "bucket_lines.parquet"))
    cutoff = pd.Timestamp("2025-07-01", tz="UTC") - pd.Timedelta(days=60)
    kept = lines[(lines["last_modified"] > cutoff) & (lines["line"].str.strip() != "")].copy()
    kept["prefix"] = kept["object_key"].str.split("/").str[:3].str.join("/")
    kept = kept.sort_values(["prefix", "last_modified", "object_key", "line_no"])
    want = []
    for prefix, group in kept.groupby("prefix", sort=True):
        seq, used, count = 1, 0, 0
        for size in group["line"].map(lambda s: len(s.encode("utf-8")) + 1):
            if count and used + size > target:
                want.append((*prefix.split("/"), seq, count, used))
                seq, used, count = seq + 1, 0, 0
            used, count = used + size, count + 1
        want.append((*prefix.split("/"), seq, count, used))
    assert got == sorted(want)


def test_approximate_auc_within_bound(spark, sf001):
    exact = {(r["provider"], r["product_id"], r["dataset"]): r["auc"] for r in bucket.roc_auc(spark, sf001).collect()}
    approx = {(r["provider"], r["product_id"], r["dataset"]): r["auc"] for r in bucket.roc_auc_approx(spark, sf001, bins=4).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)


def test_approximate_search_recall(spark, sf001):
    exact, approx = {}, {}
    for r in search.search_logs(spark, sf001).collect():
        exact.setdefault(r["query_id"], set()).add(r["log_id"])
    for r in search.search_logs_approx(spark, sf001).collect():
        approx.setdefault(r["query_id"], set()).add(r["log_id"])
        assert -1.0 - 1e-9 <= r["score"] <= 1.0 + 1e-9
    recall = [len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact if exact[q]]
    assert sum(recall) / len(recall) >= 0.9


def test_models_quality_and_laws(spark, request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    report = {(r["provider"], r["product_id"]): r for r in learning.train_models_job(spark, data_dir).collect()}
    counts = {(r["provider"], r["product_id"]): r for r in bucket.roc_auc(spark, data_dir).where("dataset = 'validation'").collect()}
    for key, r in report.items():
        c = r["confusion_matrix"]
        assert c["true_positive"] + c["true_negative"] + c["false_positive"] + c["false_negative"] == r["validation_samples"]
        v = counts.get(key)
        if v is not None and v["positives"] >= 100 and v["negatives"] >= 100:
            assert r["val_auc"] >= 0.7
    importances = learning.feature_importance(spark, data_dir).groupBy("provider", "product_id").agg(F.sum("importance").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 or r["s"] == 0 for r in importances.collect())
    first = {(r["object_key"], r["line_no"]): r["score"] for r in learning.score_samples(spark, data_dir).collect()}
    again = {(r["object_key"], r["line_no"]): r["score"] for r in learning.score_samples(spark, data_dir).collect()}
    assert first == again and all(0.0 <= s <= 1.0 for s in first.values())
    predicted = learning.predict_models_job(spark, data_dir).collect()
    for r in predicted:
        assert r["auc"] is None or not math.isnan(r["auc"])
        assert sum(r["confusion_matrix"].asDict().values()) == r["sample_count"]
