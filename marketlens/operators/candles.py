"""Candles: cleaning fetched exchange candles, lookbacks, bars from trades.

Exchange candles arrive as text, unsorted, sometimes fetched twice (the
latest fetch is the truth) and with unreadable closes.  Cleaning types them,
drops rows without a whole-number ``start`` or a readable ``close`` and keeps
the latest fetch per ``(provider, product_id, granularity, start)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import parse_decimal, parse_positive_decimal, parse_whole_number
from marketlens.operators import KEY

DAY_SECONDS = 86400
DEFAULT_AS_OF = 1751328000  # 2025-07-01 00:00 UTC
DEFAULT_GRANULARITY = "ONE_HOUR"

CANDLE_VALUES = ["open", "high", "low", "close", "volume"]


def typed_candles(raw: DataFrame) -> DataFrame:
    """Type the text columns; drop rows without a whole start or valid close."""
    return (
        raw.select(
            "provider",
            "product_id",
            "granularity",
            parse_whole_number("start").alias("start"),
            *[parse_decimal(c).alias(c) for c in CANDLE_VALUES],
            "fetched_at",
        )
        .where(F.col("start").isNotNull() & F.col("close").isNotNull())
    )


def latest_fetch(typed: DataFrame, key: list[str]) -> DataFrame:
    """Keep the row with the latest ``fetched_at`` per key.

    One ``max_by`` per value column (all the same row, since rows equal in
    key and ``fetched_at`` are copies) keeps the aggregation buffer
    fixed-width, so Spark plans a hash aggregate that combines map-side.
    """
    values = [c for c in typed.columns if c not in key and c != "fetched_at"]
    latest = [F.max_by(c, F.col("fetched_at")).alias(c) for c in values]
    return typed.groupBy(*key).agg(*latest, F.max("fetched_at").alias("fetched_at")).select(*key, *values, "fetched_at")


def clean_candles(raw: DataFrame, granularity: str | None = DEFAULT_GRANULARITY) -> DataFrame:
    """Cleaned candles of one granularity (or all, with ``None``)."""
    if granularity is not None:
        raw = raw.where(F.col("granularity") == F.lit(granularity))
    key = [*KEY, "granularity", "start"]
    return latest_fetch(typed_candles(raw), key)


def in_lookback(as_of: int, lookback_seconds: int = DAY_SECONDS, column: str = "start"):
    return (F.col(column) >= F.lit(as_of - lookback_seconds)) & (F.col(column) < F.lit(as_of))


def candle_lookback(
    raw: DataFrame,
    as_of: int = DEFAULT_AS_OF,
    granularity: str = DEFAULT_GRANULARITY,
    lookback_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Each product's cleaned candles in ``[as_of - lookback, as_of)``.

    The window predicate only touches key columns, so it is applied before
    de-duplication and the re-fetch aggregate sees only the lookback rows.
    """
    typed = typed_candles(raw.where(F.col("granularity") == F.lit(granularity)))
    typed = typed.where(in_lookback(as_of, lookback_seconds))
    cleaned = latest_fetch(typed.repartition(*KEY), [*KEY, "granularity", "start"])
    return cleaned.select(*KEY, "start", *CANDLE_VALUES, "fetched_at")


def latest_per_product(raw: DataFrame) -> DataFrame:
    """The newest cleaned candle of every product and granularity."""
    typed = typed_candles(raw)
    key = [*KEY, "granularity"]
    # Among rows of the greatest start, the latest fetch wins: order by both.
    newest = F.max_by(F.struct("start", *CANDLE_VALUES, "fetched_at"), F.struct("start", "fetched_at"))
    return typed.groupBy(*key).agg(newest.alias("_row")).select(*key, "_row.*")


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Trades whose price and size read as finite positive decimals."""
    return ticks.withColumn("price", parse_positive_decimal("price")).withColumn(
        "size", parse_positive_decimal("size")
    ).where(F.col("price").isNotNull() & F.col("size").isNotNull())


def candle_bars(ticks: DataFrame, bar_seconds: int = 3600) -> DataFrame:
    """OHLCV bars of ``bar_seconds`` from the trade feed; empty intervals give no row.

    Two aggregation levels: redeliveries are merged on ``trade_id`` (the
    earliest valid delivery wins), which spreads a hot product over many
    tasks, and the bar aggregate then combines map-side, so only partial bar
    states cross the second shuffle.
    """
    first = F.col("received_at")
    one_per_trade = (
        clean_trades(ticks.select("trade_id", *KEY, "trade_time", "price", "size", "received_at"))
        .groupBy("trade_id", *KEY)
        .agg(
            F.min_by("trade_time", first).alias("trade_time"),
            F.min_by("price", first).alias("price"),
            F.min_by("size", first).alias("size"),
        )
        .withColumn(
            "start",
            F.floor(F.unix_micros("trade_time") / F.lit(bar_seconds * 1_000_000)) * F.lit(bar_seconds),
        )
    )
    bar_key = [*KEY, "start"]
    order = F.struct("trade_time", "trade_id")
    return one_per_trade.groupBy(*bar_key).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ).select(*bar_key, "open", "high", "low", "close", "volume", "trade_count")


def roll_up(bars: DataFrame, bar_seconds: int = DAY_SECONDS, count: str = "candle_count") -> DataFrame:
    """Coarser bars from finer ones, whether fetched, built from trades or rolled up before.

    Everything that a bar tells can be merged, so rolling up in several steps
    gives the same bars as in one.  ``count`` names the column that counts
    what a bar holds; without one in ``bars``, each row counts once.  Highs,
    lows and volumes skip unreadable values; an unreadable first open or last
    close stays null.
    """
    held = F.col(count) if count in bars.columns else F.lit(1)
    coarser = F.floor(F.col("start") / F.lit(bar_seconds)) * F.lit(bar_seconds)
    rows = bars.select(*KEY, coarser.alias("bar"), "start", *CANDLE_VALUES, held.cast("bigint").alias(count))
    merged = rows.groupBy(*KEY, F.col("bar")).agg(
        F.min_by("open", "start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "start").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(count).alias(count),
    )
    return merged.select(*KEY, F.col("bar").alias("start"), *CANDLE_VALUES, count)


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One typed row per trade, first arrival kept, deliveries counted."""
    payload = F.struct("provider", "product_id", "trade_time", "price", "size", "side")
    merged = ticks.groupBy("trade_id").agg(
        F.min_by(payload, F.col("received_at")).alias("_p"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )
    return merged.select(
        "trade_id",
        "_p.provider",
        "_p.product_id",
        "_p.trade_time",
        parse_decimal("_p.price").alias("price"),
        parse_decimal("_p.size").alias("size"),
        "_p.side",
        "first_received_at",
        "deliveries",
        ((F.unix_micros("first_received_at") - F.unix_micros("_p.trade_time")) / F.lit(1_000_000.0)).alias(
            "delay_seconds"
        ),
    )


STORE_KEY = [*KEY, "granularity", "start"]
REJECT_BAD_START = "start is not a whole number"
REJECT_BAD_CLOSE = "close is missing or not a number"


def candle_rejects(raw: DataFrame) -> DataFrame:
    """Fetched candles that cannot enter the store, with the reason."""
    start = parse_whole_number("start")
    close = parse_decimal("close")
    reason = F.when(start.isNull(), F.lit(REJECT_BAD_START)).when(close.isNull(), F.lit(REJECT_BAD_CLOSE))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def store_rows(typed: DataFrame) -> DataFrame:
    """Collapse typed candles to one store row per key, remembering every fetch time."""
    latest = F.max_by(F.struct(*CANDLE_VALUES, "fetched_at"), F.col("fetched_at"))
    return typed.groupBy(*STORE_KEY).agg(
        latest.alias("_v"), F.array_sort(F.collect_set("fetched_at")).alias("fetch_times")
    ).select(*STORE_KEY, "_v.*", "fetch_times")


def merge_store(current: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Upsert: a later ``fetched_at`` replaces the stored row; fetch times accumulate.

    Associative, commutative and idempotent, so batches may arrive in any
    order or twice.
    """
    both = current.select(*STORE_KEY, *CANDLE_VALUES, "fetched_at", "fetch_times").unionByName(
        batch_rows.select(*STORE_KEY, *CANDLE_VALUES, "fetched_at", "fetch_times")
    )
    latest = F.max_by(F.struct(*CANDLE_VALUES, "fetched_at"), F.col("fetched_at"))
    return both.groupBy(*STORE_KEY).agg(
        latest.alias("_v"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetch_times")))).alias("fetch_times")
    ).select(*STORE_KEY, "_v.*", "fetch_times")


HOUR_SECONDS = 3600
# Missing hours are first laid out in spans of this many, so that no long gap becomes one huge array.
GAP_SPAN = 10_000


def candle_gaps(cleaned: DataFrame) -> DataFrame:
    """The whole hours between a product's first and last candle that no candle starts at.

    ``cleaned`` has one row per product and start.  Each candle looks at the
    next one and gives a row for every whole hour in between.
    """
    later = F.lead("start").over(Window.partitionBy(*KEY).orderBy("start"))
    first = F.col("start") - F.pmod("start", F.lit(HOUR_SECONDS)) + HOUR_SECONDS
    missing = F.floor((F.col("_next") - 1 - F.col("_first")) / HOUR_SECONDS)
    span = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_missing"), F.lit(GAP_SPAN).cast("bigint")))
    last = F.least(F.col("_span") + GAP_SPAN - 1, F.col("_missing"))
    gaps = (
        cleaned.select(*KEY, "start", later.alias("_next"), first.alias("_first"))
        .where(F.col("_first") < F.col("_next"))
        .select(*KEY, "_first", missing.alias("_missing"))
        .select(*KEY, "_first", "_missing", span.alias("_span"))
        .select(*KEY, "_first", F.explode(F.sequence("_span", last)).alias("_hour"))
    )
    return gaps.select(*KEY, (F.col("_first") + F.col("_hour") * HOUR_SECONDS).alias("start"))


def reconcile_candles(cleaned: DataFrame, bars: DataFrame) -> DataFrame:
    """Fetched candles beside the bars of the trades they summarise, by product and start.

    Either side has at most one row per key, so both are stacked and merged
    by one aggregate, which also matches keys that hold nulls.
    """
    key = [*KEY, "start"]
    fetched = cleaned.select(*key, F.col("close").alias("candle_close"), "high", "low")
    traded = bars.select(*key, F.col("close").alias("trade_close"), F.col("high").alias("_top"), F.col("low").alias("_bottom"))
    values = ["candle_close", "high", "low", "trade_close", "_top", "_bottom"]
    both = fetched.unionByName(traded, allowMissingColumns=True).groupBy(*key).agg(*[F.max(c).alias(c) for c in values])
    found_in = (
        F.when(F.col("trade_close").isNull(), "candles").when(F.col("candle_close").isNull(), "trades").otherwise("both")
    )
    comparable = F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("_top").isNotNull()
    outside = (F.col("_top") > F.col("high")) | (F.col("_bottom") < F.col("low"))
    return both.select(
        *key,
        found_in.alias("found_in"),
        "candle_close",
        "trade_close",
        (F.col("trade_close") - F.col("candle_close")).alias("close_difference"),
        F.when(comparable, outside).alias("outside_range"),
    )
