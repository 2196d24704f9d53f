"""Physical plans: pushed filters, pruned columns, no Python in the hot path, few shuffles."""

import re


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_prefix_scan_is_pushed(spark, sf001):
    from marketlens.plans import bucket

    text = _formatted(bucket.scan_dataset(spark, sf001))
    assert "StringStartsWith(object_key,HARBOR/BTC-USD/train/)" in text
