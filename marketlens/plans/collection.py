"""Collection jobs: from queue messages to stored candles and order samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import candles as C
from marketlens.operators import ingest as G
from marketlens.session import storage_for
from marketlens.sources.stored import append_new, finished_parts, materialize, write_versioned
from marketlens.sources.tables import read_table

DEAD_LETTER_COLUMNS = ["queue", "message_id", "first_received_at", "body", "status_code", "reason"]


def _first(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.first_deliveries(read_table(spark, data_dir, "collect_messages"))


def _classified(spark: SparkSession, data_dir: str, max_age_seconds: float | None = None) -> DataFrame:
    return G.classify_messages(G.decode(_first(spark, data_dir)), max_age_seconds)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope fields and list sizes of every collection message."""
    return G.decoded_summary(G.decode(_first(spark, data_dir)))


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body and required-key checks of every collection message."""
    v = G.validate(G.decode(_first(spark, data_dir)))
    return v.select("message_id", "status_code", "reason", (F.col("status_code") == 200).alias("accepted"))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing of every valid collection message by its data collection type."""
    routed = G.route(G.validate(G.decode(_first(spark, data_dir))))
    return routed.where(F.col("effective_type").isNotNull()).select(
        "message_id", "provider", "product_id", "effective_type", "route", "status_code", "reason"
    ).withColumn("reason", F.when(F.col("status_code") != 200, F.col("reason")))


def flatten_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trend-labelled candles of accepted historical messages."""
    return G.flatten_candles(_classified(spark, data_dir)).select(*G.CANDLE_ROW_COLUMNS)


def order_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled order feature rows of accepted position messages, split applied."""
    return G.order_samples(_classified(spark, data_dir)).select(*G.ORDER_ROW_COLUMNS)


def append_lines(lines: DataFrame, folder: str) -> None:
    """Append new ``(message_id, pos)`` lines as text under ``provider/product/dataset``.

    Every call that brings new lines adds a numbered part: first its keys,
    then its text.  Keys count only once the text of their part is complete,
    and readers take complete parts only, so a run that stops halfway
    neither loses lines nor repeats them.
    """
    spark = lines.sparkSession
    keys, ledger, objects = ["message_id", "pos"], folder + "/keys", folder + "/objects"
    done = [f"{ledger}/version={number:06d}" for number in finished_parts(spark, objects)]
    if done:
        lines = lines.join(spark.read.parquet(*done).select(*keys), keys, "left_anti")
    fresh = materialize(lines, "new_lines")
    if fresh.isEmpty():
        return
    part = write_versioned(fresh.select(*keys), ledger).rsplit("/", 1)[1]
    fresh.select("provider", "product_id", "dataset", "line").write.partitionBy(
        "provider", "product_id", "dataset"
    ).text(f"{objects}/{part}")


def stored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines appended to ``folder``, each with its provider, product and dataset."""
    schema = "line string, provider string, product_id string, dataset string, version int"
    parts = finished_parts(spark, folder + "/objects")
    if not parts:
        return spark.createDataFrame([], schema).drop("version")
    read = spark.read.schema(schema).option("basePath", folder + "/objects")
    return read.text(list(parts.values())).drop("version")


def write_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines of accepted candles, appended under each product's historical path."""
    lines = G.candle_lines(G.flatten_candles(_classified(spark, data_dir)))
    append_lines(lines, storage_for(spark, data_dir, "collected_text", "candles"))
    return lines


def write_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines of accepted orders, appended under each product's train or validation path."""
    lines = G.order_lines(G.order_samples(_classified(spark, data_dir)))
    append_lines(lines, storage_for(spark, data_dir, "collected_text", "orders"))
    return lines


def map_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both side-to-label rules for every accepted order."""
    orders = G.order_samples(_classified(spark, data_dir))
    return orders.select(
        "message_id",
        "pos",
        "side",
        G.ingest_label(F.col("side")).alias("ingest_label"),
        G.conversion_label(F.col("side")).alias("conversion_label"),
    )


def position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was bought, sold and paid in fees per product, over all accepted orders."""
    return G.position_totals(G.order_samples(_classified(spark, data_dir)))


def split_dataset(spark: SparkSession, data_dir: str, seed: int = G.SPLIT_SEED) -> DataFrame:
    """Stable train/validation split of every collection message."""
    ids = read_table(spark, data_dir, "collect_messages").select("message_id").distinct()
    bucket, dataset = G.split_dataset(F.col("message_id"), seed)
    return ids.select("message_id", bucket.alias("bucket"), dataset.alias("dataset"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each collection message with its order in its product group."""
    return G.dedup_messages(_first(spark, data_dir))


def expire_messages(spark: SparkSession, data_dir: str, max_age_seconds: float = 60.0) -> DataFrame:
    """Messages consumed later than the queue's retention allows."""
    return G.expire_messages(_first(spark, data_dir), max_age_seconds)


def encode_messages(spark: SparkSession, data_dir: str, granularity: str = C.DEFAULT_GRANULARITY) -> DataFrame:
    """Stored hourly candles as collection messages, one per product and UTC day."""
    raw = read_table(spark, data_dir, "exchange_candles").where(F.col("granularity") == F.lit(granularity))
    typed = raw.withColumn("_start", G.parse_whole_number("start")).where(F.col("_start").isNotNull())
    latest = F.max_by(F.struct("start", "low", "high", "open", "close", "volume"), F.col("fetched_at"))
    per_candle = typed.groupBy("provider", "product_id", "_start").agg(latest.alias("c"))
    day = F.to_date(F.timestamp_seconds("_start"))
    grouped = per_candle.groupBy("provider", "product_id", day.alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_start"), F.col("c")))).alias("_cs")
    )
    ident = F.concat_ws("/", "provider", "product_id", F.date_format("day", "yyyy-MM-dd"))
    body = F.to_json(
        F.struct(
            F.col("provider"),
            F.col("product_id"),
            F.md5(F.concat(F.lit("correlation:"), ident)).alias("correlation_id"),
            F.lit("historical").alias("data_collection_type"),
            F.transform("_cs", lambda x: x["c"]).alias("candle_sticks"),
        ),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(
        "provider",
        "product_id",
        "day",
        F.md5(F.concat(F.lit("message:"), ident)).alias("message_id"),
        F.concat_ws("/", "provider", "product_id").alias("group_key"),
        F.size("_cs").cast("int").alias("candle_count"),
        body.alias("body"),
    )


def collect_stores(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = storage_for(spark, data_dir, "collect")
    return {
        "candles": base + "/candles",
        "orders": base + "/orders",
        "dead_letters": storage_for(spark, data_dir, "dead_letters"),
    }


def store_collected(classified: DataFrame, stores: dict[str, str]) -> None:
    """Append accepted candles and orders and dead-letter the rejects, idempotently."""
    candles = G.flatten_candles(classified)
    candle_rows = candles.select(*G.CANDLE_ROW_COLUMNS, G.candle_line().alias("line"), F.lit(G.HISTORICAL).alias("dataset"))
    append_new(candle_rows, stores["candles"], ["message_id", "pos"], ["provider", "product_id", "dataset"])
    orders = G.order_samples(classified)
    order_rows = orders.select(*G.ORDER_ROW_COLUMNS, G.order_line().alias("line"))
    append_new(order_rows, stores["orders"], ["message_id", "pos"], ["provider", "product_id", "dataset"])
    rejected = classified.where(F.col("status_code") != 200).select(
        F.lit("collect").alias("queue"),
        "message_id",
        F.col("received_at").alias("first_received_at"),
        "body",
        "status_code",
        "reason",
    )
    append_new(rejected, stores["dead_letters"], ["queue", "message_id"], ["queue"])


def collect_batch(spark: SparkSession, data_dir: str, max_age_seconds: float | None = None) -> DataFrame:
    """Whole collection job: classify every message, store its rows, report outcomes.

    Bodies are parsed once; the parsed frame is written to the shared folder
    so the three stores and the report reuse it without re-reading or
    re-parsing, and a lost executor only costs a re-read of its part.
    """
    classified = materialize(_classified(spark, data_dir, max_age_seconds), "classified_messages")
    store_collected(classified, collect_stores(spark, data_dir))
    return classified.select(*G.OUTCOME_COLUMNS)
