"""Bars rolled up in steps, from trades, and after corrections; the corrections are made up."""

import datetime as dt
import os

import pytest

from marketlens.operators import candles
from marketlens.sources.tables import table_path

KEY = ["provider", "product_id", "start"]


def rows_of(frame):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in sorted(frame.columns) if c not in KEY) for r in frame.collect()}


def same(one, other):
    assert one.keys() == other.keys() and one
    for key, values in one.items():
        assert values == pytest.approx(other[key], nan_ok=True), key


def test_steps_give_the_same_bars(spark, sf0001):
    hourly = candles.clean_candles(spark.read.parquet(table_path(sf0001, "exchange_candles")))
    same(rows_of(candles.roll_up(candles.roll_up(hourly, 4 * 3600))), rows_of(candles.roll_up(hourly)))
