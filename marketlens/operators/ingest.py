"""Collection queue: decode, validate, route, label and encode messages.

A collection message carries either candles (``historical``) or orders
(``POSITION``) for one product.  Every message ends up accepted (status
200) or rejected with a status and reason; nothing is dropped silently.
All steps are narrow projections except the first-delivery merge, which
shuffles once on ``message_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketlens.functions import decimal_text_or_zero, parse_decimal, parse_decimal_or_zero, parse_whole_number
from marketlens.functions.text import json_strings, seeded_bucket
from marketlens.operators import KEY
from marketlens.operators.sequence import sequence_within_group
from marketlens.schemas import CANDLE_FIELDS, COLLECT_ENVELOPE, ORDER_FEATURES

NO_BODY = "No body found in the record"
MISSING_ATTRIBUTES = "Missing required attributes in the message"
UNSUPPORTED_TYPE = "Unsupported data collection type"
ACCEPTED = "Data collection handler"
EXPIRED = "Message expired"

HISTORICAL = "historical"
POSITION = "POSITION"
SPLIT_SEED = 42
TRAIN_SHARE_ABOVE = 33  # buckets 34..100 train (67%), 1..33 validation


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``: its earliest delivery.

    Redeliveries carry the same body; the partial aggregate drops copies
    map-side before the shuffle on ``message_id``.
    """
    first = F.min_by(F.struct("sent_at", "received_at", "body"), F.col("received_at"))
    return messages.groupBy("message_id").agg(first.alias("_m")).select("message_id", "_m.*")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def decode(first: DataFrame) -> DataFrame:
    """Parse bodies against the declared envelope.

    ``parsed`` is true for a JSON object; other bodies (empty, truncated,
    arrays, scalars) keep NULL fields.  ``n_keys`` counts top-level keys.
    Keys and types count only as strings: a number is not a name.
    """
    lists = [f for f in COLLECT_ENVELOPE.fields if isinstance(f.dataType, ArrayType)]
    texts = [f.name for f in COLLECT_ENVELOPE.fields if f not in lists]
    keys = F.json_object_keys("body")
    env = F.from_json("body", StructType(lists))
    return (
        first.withColumn("_keys", keys)
        .withColumn("parsed", F.col("_keys").isNotNull())
        .withColumn("_env", F.when(F.col("parsed"), env))
        .withColumn("_texts", F.when(F.col("parsed"), json_strings("body", texts)))
        .select(
            "*",
            F.size("_keys").alias("n_keys"),
            F.array_contains(F.col("_keys"), "orders").alias("has_orders_key"),
            *[F.col(f"_texts.{name}").alias(name) for name in texts],
            *[F.col(f"_env.{f.name}").alias(f.name) for f in lists],
        )
        .drop("_env", "_texts", "_keys")
    )


def decoded_summary(decoded: DataFrame) -> DataFrame:
    """Envelope fields and list sizes per message."""
    def n(c: str) -> Column:
        return F.when(F.col("parsed"), F.coalesce(F.size(c), F.lit(0))).cast("int")

    return decoded.select(
        "message_id",
        "received_at",
        "parsed",
        "provider",
        "product_id",
        "correlation_id",
        "data_collection_type",
        n("candle_sticks").alias("n_candles"),
        n("entry_positions").alias("n_entry"),
        n("exit_positions").alias("n_exit"),
        F.when(F.col("parsed"), F.coalesce(F.col("has_orders_key"), F.lit(False))).alias("has_orders_key"),
    )


def _first_missing(items: str, fields: list[str]) -> Column:
    """Name of the first field (array order, then field order) that is NULL, quoted."""
    def missing_of(x: Column) -> Column:
        return F.coalesce(*[F.when(x[f].isNull(), F.lit(f"'{f}'")) for f in fields])

    names = F.transform(F.coalesce(F.col(items), F.array()), missing_of)
    return F.try_element_at(F.filter(names, lambda m: m.isNotNull()), F.lit(1))


def orders_union() -> Column:
    """Entry positions followed by exit positions; absent lists are empty."""
    empty = F.array().cast(COLLECT_ENVELOPE["entry_positions"].dataType)
    return F.concat(F.coalesce(F.col("entry_positions"), empty), F.coalesce(F.col("exit_positions"), empty))


def split_dataset(message_id: Column, seed: int = SPLIT_SEED) -> tuple[Column, Column]:
    bucket = seeded_bucket(message_id, seed)
    return bucket, F.when(bucket > TRAIN_SHARE_ABOVE, F.lit("train")).otherwise(F.lit("validation"))


def validate(decoded: DataFrame) -> DataFrame:
    """Status and reason of the body and required-key checks (first match wins)."""
    no_body = ~F.col("parsed") | (F.col("n_keys") == 0)
    missing = _blank(F.col("provider")) | _blank(F.col("product_id")) | _blank(F.col("correlation_id"))
    status = F.when(no_body, 500).when(missing, 500).otherwise(200)
    reason = F.when(no_body, NO_BODY).when(missing, MISSING_ATTRIBUTES)
    return decoded.withColumn("status_code", status.cast("int")).withColumn("reason", reason)


def effective_type() -> Column:
    t = F.col("data_collection_type")
    return F.when(_blank(t), F.lit(POSITION)).otherwise(t)


def route(validated: DataFrame) -> DataFrame:
    """Route valid messages by type; unsupported types get 400."""
    t = effective_type()
    r = F.when(t == HISTORICAL, "candles").when(t == POSITION, "orders")
    ok = F.col("status_code") == 200
    return (
        validated.withColumn("effective_type", F.when(ok, t))
        .withColumn("route", F.when(ok, r))
        .withColumn(
            "reason", F.when(ok & F.col("route").isNull(), F.lit(UNSUPPORTED_TYPE)).otherwise(F.col("reason"))
        )
        .withColumn(
            "status_code",
            F.when(ok & F.col("route").isNull(), F.lit(400)).otherwise(F.col("status_code")).cast("int"),
        )
    )


def classify_messages(decoded: DataFrame, max_age_seconds: float | None = None, seed: int = SPLIT_SEED) -> DataFrame:
    """Full outcome per message: status, reason, route, dataset and row count.

    Optional ``max_age_seconds`` rejects messages consumed later than the
    queue's retention (500, ``Message expired``) before any other check.
    """
    routed = route(validate(decoded))
    candle_gap = _first_missing("candle_sticks", CANDLE_FIELDS)
    order_gap = _first_missing_orders()
    gap = F.when(F.col("route") == "candles", candle_gap).when(F.col("route") == "orders", order_gap)
    ok = F.col("status_code") == 200
    _, dataset = split_dataset(F.col("message_id"), seed)
    out = (
        routed.withColumn("_gap", F.when(ok, gap))
        .withColumn("status_code", F.when(F.col("_gap").isNotNull(), F.lit(500)).otherwise(F.col("status_code")))
        .withColumn("reason", F.coalesce(F.col("_gap"), F.col("reason")))
    )
    if max_age_seconds is not None:
        expired = message_age() > F.lit(float(max_age_seconds))
        out = out.withColumn("status_code", F.when(expired, F.lit(500)).otherwise(F.col("status_code"))).withColumn(
            "reason", F.when(expired, F.lit(EXPIRED)).otherwise(F.col("reason"))
        ).withColumn("route", F.when(~expired, F.col("route")))
    ok = F.col("status_code") == 200
    rows = F.when(F.col("route") == "candles", F.coalesce(F.size("candle_sticks"), F.lit(0))).otherwise(
        F.size(orders_union())
    )
    return (
        out.withColumn("reason", F.when(ok, F.lit(ACCEPTED)).otherwise(F.col("reason")))
        .withColumn("dataset", F.when(ok, F.when(F.col("route") == "candles", F.lit(HISTORICAL)).otherwise(dataset)))
        .withColumn("rows_written", F.when(ok, rows).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("status_code", F.col("status_code").cast("int"))
        .drop("_gap")
    )


def _first_missing_orders() -> Column:
    fields = [*ORDER_FEATURES, "side"]

    def missing_of(x: Column) -> Column:
        return F.coalesce(*[F.when(x[f].isNull(), F.lit(f"'{f}'")) for f in fields])

    names = F.transform(orders_union(), missing_of)
    return F.try_element_at(F.filter(names, lambda m: m.isNotNull()), F.lit(1))


OUTCOME_COLUMNS = ["message_id", "status_code", "reason", "route", "dataset", "rows_written"]


def message_age() -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)


def flatten_candles(classified: DataFrame) -> DataFrame:
    """One typed, trend-labelled row per candle of accepted historical messages."""
    accepted = classified.where((F.col("status_code") == 200) & (F.col("route") == "candles"))
    rows = accepted.select("message_id", "provider", "product_id", F.posexplode("candle_sticks").alias("pos", "c"))
    typed = rows.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "provider",
        "product_id",
        parse_whole_number("c.start").alias("start"),
        *[parse_decimal("c." + f).alias(f) for f in ["open", "high", "low", "close", "volume"]],
        *[F.col("c." + f).alias("_raw_" + f) for f in CANDLE_FIELDS],
    )
    up = F.col("close").isNotNull() & F.col("open").isNotNull() & (F.col("close") > F.col("open"))
    return typed.withColumn("trend", F.when(up, "up").otherwise("down"))


CANDLE_ROW_COLUMNS = [
    "message_id", "pos", "provider", "product_id", "start", "open", "high", "low", "close", "volume", "trend",
]


def candle_line() -> Column:
    """Headerless CSV line ``start,open,high,low,close,volume,trend`` as the values arrived."""
    return F.concat_ws(",", *[F.coalesce(F.col("_raw_" + f), F.lit("")) for f in CANDLE_FIELDS], F.col("trend"))


def candle_lines(candles: DataFrame) -> DataFrame:
    return candles.select(
        "message_id", "pos", "provider", "product_id", F.lit(HISTORICAL).alias("dataset"), candle_line().alias("line")
    )


def order_samples(classified: DataFrame) -> DataFrame:
    """One labelled feature row per order of accepted position messages."""
    accepted = classified.where((F.col("status_code") == 200) & (F.col("route") == "orders"))
    rows = accepted.select(
        "message_id", "provider", "product_id", "correlation_id", "dataset",
        F.posexplode(orders_union()).alias("pos", "o"),
    )
    return rows.select(
        "message_id",
        F.col("pos").cast("int").alias("pos"),
        "provider",
        "product_id",
        "correlation_id",
        ingest_label(F.col("o.side")).alias("label"),
        F.array(*[parse_decimal_or_zero("o." + f) for f in ORDER_FEATURES]).alias("features"),
        "dataset",
        F.col("o.side").alias("side"),
        *[F.col("o." + f).alias("_raw_" + f) for f in ORDER_FEATURES],
    )


ORDER_ROW_COLUMNS = ["message_id", "pos", "provider", "product_id", "correlation_id", "label", "features", "dataset"]


def position_totals(orders: DataFrame) -> DataFrame:
    """Sizes, values and fees of each product's orders, summed; unreadable values count as 0."""
    def value(name: str) -> Column:
        return F.col("features")[ORDER_FEATURES.index(name)]

    def total(name: str, side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, value(name)).otherwise(0.0))

    return orders.groupBy("provider", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        total("filled_size", "BUY").alias("bought_size"),
        total("filled_value", "BUY").alias("bought_value"),
        total("filled_size", "SELL").alias("sold_size"),
        total("filled_value", "SELL").alias("sold_value"),
        F.sum(value("total_fees")).alias("fees"),
    )


def order_line() -> Column:
    """Dense one-based LIBSVM line ``label 1:v ... 8:v``; unreadable values become ``0``."""
    parts = [F.concat(F.lit(f"{i}:"), decimal_text_or_zero("_raw_" + f)) for i, f in enumerate(ORDER_FEATURES, 1)]
    return F.concat_ws(" ", F.col("label").cast("string"), *parts)


def order_lines(orders: DataFrame) -> DataFrame:
    return orders.select("message_id", "pos", "provider", "product_id", "dataset", order_line().alias("line"))


def ingest_label(side: Column) -> Column:
    """Collector's rule: exactly ``BUY`` is 0, anything else 1."""
    return F.when(side.eqNullSafe(F.lit("BUY")), 0).otherwise(1).cast("int")


def conversion_label(side: Column) -> Column:
    """Converter's rule: ``BUY`` 0, ``SELL`` 1, anything else (NULL too) 0."""
    return F.when(side.eqNullSafe(F.lit("SELL")), 1).otherwise(0).cast("int")


def group_key() -> Column:
    return F.concat_ws("/", F.col("provider"), F.col("product_id")).alias("group_key")


def dedup_messages(first: DataFrame) -> DataFrame:
    """First deliveries with a group key and their order within the group.

    Equal bodies under different ids are different messages.  ``seq`` is an
    explicit order, ``(received_at, message_id)``, within ``provider/product``;
    it is computed without sending a hot product's messages to one task.
    """
    env = json_strings("body", KEY)
    keyed = first.withColumn("_e", F.when(F.json_object_keys("body").isNotNull(), env)).withColumn(
        "group_key", F.concat(F.col("_e.provider"), F.lit("/"), F.col("_e.product_id"))
    )
    numbered = sequence_within_group(
        keyed.select("message_id", "sent_at", "received_at", "body", "group_key"), "group_key", ["received_at", "message_id"]
    )
    return numbered.select("message_id", "sent_at", "received_at", "body", "group_key", "seq")


def expire_messages(first: DataFrame, max_age_seconds: float = 60.0) -> DataFrame:
    age = message_age()
    return first.select(
        "message_id", "sent_at", "received_at", age.alias("age_seconds"), (age > F.lit(float(max_age_seconds))).alias("expired")
    )
