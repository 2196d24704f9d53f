"""Golden values and edge cases on small frames built in the test."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions import format_two_decimals, parse_decimal, parse_whole_number, seeded_bucket
from marketlens.operators import metrics as X
from marketlens.operators import search as Q

SERIES = {
    "ramp": [1, 2, 3, 4, 5],
    "fall": [5, 4, 3, 2, 1],
    "flat": [7, 7, 7, 7, 7],
    "zigzag": [10, 12, 11, 15, 14, 13, 18, 17, 19, 16, 20, 22, 21, 25, 23, 24],
}
EXPECTED = {
    "ramp": dict(rolling_avg=3, ema=3.395062, rsi=None, bollinger_upper=6.162278, bollinger_lower=-0.162278,
                 price_change=1, volume_change=10, daily_high=5, daily_low=1, buying_momentum=4, selling_momentum=0),
    "fall": dict(rolling_avg=3, ema=2.604938, rsi=0, bollinger_upper=6.162278, bollinger_lower=-0.162278,
                 price_change=-1, volume_change=10, daily_high=5, daily_low=1, buying_momentum=0, selling_momentum=4),
    "flat": dict(rolling_avg=7, ema=7, rsi=None, bollinger_upper=7, bollinger_lower=7,
                 price_change=0, volume_change=10, daily_high=7, daily_low=7, buying_momentum=0, selling_momentum=0),
    "zigzag": dict(rolling_avg=23, ema=22.654452, rsi=68.75, bollinger_upper=26.162278, bollinger_lower=19.837722,
                   price_change=1, volume_change=10, daily_high=25, daily_low=10, buying_momentum=24, selling_momentum=10),
}
AS_OF = 100_000


def _series_frame(spark, rows_by_product):
    rows = []
    for product, closes in rows_by_product.items():
        for i, c in enumerate(closes):
            rows.append(("TEST", product, AS_OF - 3600 * (len(closes) - i), float(c), 10.0 * (i + 1)))
    return spark.createDataFrame(rows, "provider string, product_id string, start bigint, close double, volume double")


def test_tolerant_number_parsing(spark):
    # made-up dirty values as they arrive from exchanges
    df = spark.createDataFrame([("1.5",), ("",), ("NaN",), ("abc",), ("1d",), (" 2 ",), ("Infinity",), (None,), ("-3e2",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [1.5, None, None, None, None, 2.0, None, None, -300.0]
    whole = [r[0] for r in df.select(parse_whole_number("v")).collect()]
    assert whole == [None, None, None, None, None, 2, None, None, None]


def test_split_buckets(spark):
    df = spark.createDataFrame([("corr-id",), ("test-123",), ("test-456",)], "m string")
    assert [r[0] for r in df.select(seeded_bucket(F.col("m"))).collect()] == [89, 35, 8]


def test_two_decimal_formatting(spark):
    df = spark.createDataFrame([(3.14159,), (-0.001,), (1234567.891,), (None,), (-2.5,), (0.0,)], "x double")
    got = [r[0] for r in df.select(format_two_decimals(F.col("x"))).collect()]
    assert got == ["3.14", "0.00", "1234567.89", None, "-2.50", "0.00"]


METRIC_CASES = [
    ([(0, 0.9), (1, 0.9)], 0.5, 0.5, (1, 0, 1, 0)),
    ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (0, 0.5), (1, 0.5)], 0.666667, 0.722222, (1, 3, 0, 2)),
    ([(1, 0.9), (1, 0.8)], 1.0, None, (2, 0, 0, 0)),
]


@pytest.mark.parametrize("rows,acc,auc,confusion", METRIC_CASES)
def test_metric_golden_values(spark, rows, acc, auc, confusion):
    df = spark.createDataFrame([("g", l, s) for l, s in rows], "g string, label int, score double")
    scored = df.withColumn("prediction", X.classify(F.col("score")))
    assert scored.where(F.col("score") == 0.5).select("prediction").distinct().collect() in ([], [(0,)])
    a = X.accuracy(scored, ["g"]).first()
    assert a["accuracy"] == pytest.approx(acc, abs=1e-6)
    exact = X.roc_auc(scored, ["g"]).first()
    approx = X.roc_auc_approx(scored, ["g"]).first()
    if auc is None:
        assert exact["auc"] is None and approx["auc"] is None
    else:
        assert exact["auc"] == pytest.approx(auc, abs=1e-6)
        assert approx["auc"] == pytest.approx(auc, abs=1e-6)
    c = X.confusion_matrix(scored, ["g"]).first()
    assert (c["true_positive"], c["true_negative"], c["false_positive"], c["false_negative"]) == confusion


def test_auc_approx_bins_many_scores(spark):
    rows = [("g", i % 2, (i * 7919 % 5000) / 5000.0) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    exact = X.roc_auc(df, ["g"]).first()["auc"]
    approx = X.roc_auc_approx(df, ["g"], bins=1000).first()["auc"]
    assert abs(approx - exact) <= 0.02 * exact


def test_auc_approx_stays_within_two_percent(spark):
    """Skewed, tied and unbalanced scores, made up here."""
    pick = random.Random(7)
    groups = {
        "tied": [(0, k / 1e6) for k in range(20)] + [(1, 0.5)] * 5000 + [(1, 0.6 + k / 1e6) for k in range(1500)],
        "few positives": [(0, pick.random()) for _ in range(20_000)] + [(1, pick.random() ** 0.2) for _ in range(5)],
        "reversed": [(0, 0.5 + pick.random()) for _ in range(5000)] + [(1, pick.random() * 0.51) for _ in range(5000)],
        "skewed": [(k % 2, pick.random() ** (30 if k % 2 else 40)) for k in range(20_000)],
        "heavy negatives": [(0, 0.3)] * 8000 + [(k % 2, pick.random()) for k in range(4000)],
    }
    rows = [(g, label, score) for g, pairs in groups.items() for label, score in pairs]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    exact = {r["g"]: r["auc"] for r in X.roc_auc(df, ["g"]).collect()}
    for r in X.roc_auc_approx(df, ["g"]).collect():
        assert abs(r["auc"] - exact[r["g"]]) <= 0.02 * exact[r["g"]], (r, exact[r["g"]])
    assert exact["tied"] == 1.0


def test_cosine_search_fixture(spark):
    logs = spark.createDataFrame(
        [("1", "a", [0.1, 0.2, 0.3]), ("2", "b", [0.2, 0.1, 0.4]), ("3", "c", [0.3, 0.2, 0.1]), ("4", "zero", [0.0, 0.0, 0.0]),
         ("5", "short", [0.1, 0.2]), ("6", "none", None)],
        "log_id string, content string, embedding array<float>",
    )
    queries = spark.createDataFrame(
        [("q1", "x", [0.1, 0.2, 0.3], None), ("q2", "x", None, 2), ("q3", "x", [0.1, 0.2, 0.3], 0)],
        "query_id string, query_text string, embedding array<float>, top_k int",
    )
    hits = Q.search_logs(logs, queries).orderBy("query_id", "rank").collect()
    q1 = [(h["log_id"], round(h["score"], 6)) for h in hits if h["query_id"] == "q1"]
    assert q1 == [("1", 1.0), ("2", 0.933139), ("3", 0.714286)]
    q2 = [(h["log_id"], h["score"]) for h in hits if h["query_id"] == "q2"]
    assert q2 == [("1", 1.0), ("2", 1.0)]
    assert not [h for h in hits if h["query_id"] == "q3"]
    found = {r["log_id"]: r for r in Q.get_logs(logs, spark.createDataFrame([("1",), ("999",)], "log_id string")).collect()}
    assert found["1"]["score"] == 1.0 and found["999"]["error"] == Q.NOT_FOUND


def test_sequence_within_group_matches_row_number(spark):
    from pyspark.sql import Window

    from marketlens.operators.sequence import sequence_within_group

    # one hot group with most rows, a few small groups and rows without a group
    rows = [("hot", i % 997, f"id{i:05d}") for i in range(3000)]
    rows += [("small", i, f"s{i}") for i in range(5)] + [(None, i, f"n{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "g string, t int, id string")
    got = sequence_within_group(df, "g", ["t", "id"], partitions=8)
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.withColumn("want", F.row_number().over(w))
    joined = got.join(want, ["id"])
    assert joined.count() == len(rows)
    assert joined.where(F.col("seq") != F.col("want")).count() == 0


def test_running_total_matches_window(spark):
    from pyspark.sql import Window

    from marketlens.operators.sequence import running_total

    rows = [("hot", i, (i * 37) % 11) for i in range(2000)] + [("cold", i, i) for i in range(6)] + [(None, i, 1) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, s int, v long")
    got = running_total(df, ["g"], "s", "v", "upto", partitions=8)
    w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.sum("v").over(w))
    joined = got.join(want, [got["s"] == want["s"], got["g"].eqNullSafe(want["g"])])
    assert joined.count() == len(rows)
    assert joined.where(got["upto"] != want["want"]).count() == 0
