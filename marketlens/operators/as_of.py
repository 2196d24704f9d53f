"""Indicators as they stood when a request arrived.

Each request has its own 24 hours of candles, and may only see fetches that
were made before it.  The fetches of a product are kept as one short array per
day of candles.  A request meets the arrays of the two days that its window
touches, and everything else happens within its row: there are no rows for
pairs of requests and candles, and requests for one busy product can be spread
over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.candles import DAY_SECONDS
from marketlens.operators.indicators import EMA_SPAN, INDICATORS, MIN_CANDLES, ROLLING_ROWS, RSI_ROWS, _alpha, _rsi


def fetches_by_day(typed: DataFrame) -> DataFrame:
    """All fetches of each product's candles as one array per day, ordered by start and time of fetch.

    ``typed`` holds typed candles of one provider and granularity, so an
    array's length is bounded by the candles of a day and their fetches.
    """
    fetch = F.struct("start", "fetched_at", "close", "volume")
    day = F.floor(F.col("start") / DAY_SECONDS)
    return typed.groupBy("product_id", day.alias("day")).agg(F.sort_array(F.collect_list(fetch)).alias("fetches"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def _last(values: Column, rows: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - (rows - 1), F.lit(1)), F.lit(rows))


def array_indicators(closes: Column, volumes: Column, span: int = EMA_SPAN) -> dict[str, Column]:
    """The eleven indicators of one series, given as arrays in order of time; all null below five candles."""
    closes = F.when(F.size(closes) >= MIN_CANDLES, closes)
    n, alpha = F.size(closes), _alpha(span)
    recent = _last(closes, ROLLING_ROWS)
    mean = _mean(recent)
    spread = F.sqrt(F.aggregate(recent, F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean)) / (ROLLING_ROWS - 1))
    moves = F.concat(F.array(F.lit(0.0)), F.zip_with(F.slice(closes, F.lit(2), n - 1), F.slice(closes, F.lit(1), n - 1), lambda x, before: x - before))
    gains, losses = F.transform(moves, lambda d: F.greatest(d, F.lit(0.0))), F.transform(moves, lambda d: F.greatest(-d, F.lit(0.0)))
    values = {
        "rolling_avg": mean,
        "ema": F.aggregate(F.slice(closes, F.lit(2), n - 1), F.get(closes, F.lit(0)), lambda e, x: e + F.lit(alpha) * (x - e)),
        "rsi": _rsi(_mean(_last(gains, RSI_ROWS)), _mean(_last(losses, RSI_ROWS))),
        "bollinger_upper": mean + 2 * spread,
        "bollinger_lower": mean - 2 * spread,
        "price_change": F.get(moves, n - 1),
        "volume_change": F.when(n.isNotNull(), F.get(volumes, n - 1) - F.get(volumes, n - 2)),
        "daily_high": F.array_max(closes),
        "daily_low": F.array_min(closes),
        "buying_momentum": F.aggregate(gains, F.lit(0.0), lambda total, x: total + x),
        "selling_momentum": F.aggregate(losses, F.lit(0.0), lambda total, x: total + x),
    }
    return {name: values[name] for name in INDICATORS}


def context_at_request(requests: DataFrame, typed: DataFrame) -> DataFrame:
    """Add ``as_of``, ``candle_count`` and the indicators to requests that need them.

    ``requests`` carries product_id, received_at and needs_indicators.  Of
    several fetches of a candle, the latest one that the request could know
    counts, so later corrections never change a request's row.
    """
    by_day = fetches_by_day(typed)
    as_of = F.floor(F.unix_micros("received_at") / 1_000_000)
    last_day = F.when(F.col("needs_indicators"), F.floor((as_of - 1) / DAY_SECONDS))
    framed = requests.withColumns({"as_of": as_of, "_day": last_day, "_before": last_day - 1})
    for name, days in (("_late", "_day"), ("_early", "_before")):
        array = by_day.select(F.col("product_id").alias("_product"), F.col("day").alias("_of"), F.col("fetches").alias(name))
        framed = framed.join(array, (F.col("product_id") == F.col("_product")) & (F.col(days) == F.col("_of")), "left").drop("_product", "_of")
    none = F.array().cast(by_day.schema["fetches"].dataType)
    known = F.filter(
        F.concat(F.coalesce("_early", none), F.coalesce("_late", none)),
        lambda c: (c["start"] >= F.col("as_of") - DAY_SECONDS) & (c["start"] < F.col("as_of")) & (c["fetched_at"] <= F.col("received_at")),
    )
    framed = framed.withColumn("_known", known)
    # The last fetch of each candle is the one before the next candle's first.
    following = lambda at: F.get(F.col("_known"), at + 1)["start"]
    framed = framed.withColumn("_series", F.filter("_known", lambda c, at: ~c["start"].eqNullSafe(following(at))))
    series = F.when(F.col("needs_indicators"), F.col("_series"))
    values = array_indicators(F.transform(series, lambda c: c["close"]), F.transform(series, lambda c: c["volume"]))
    counted = framed.withColumns({"candle_count": F.when(F.col("needs_indicators"), F.size("_series")).cast("bigint"), **values})
    return counted.drop("_day", "_before", "_late", "_early", "_known", "_series")
