"""Stored bucket objects: keys, CSV candle lines and LIBSVM order samples.

Objects are keyed ``provider/product_id/dataset/name``.  ``historical``
objects hold headerless candle CSV lines ``start,open,high,low,close,
volume,trend``; ``train`` and ``validation`` objects hold LIBSVM lines
``label 1:v ... 8:v`` of the eight order features.  All parsing is done
with column expressions, one line per row, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import decimal_text_or_zero, parse_decimal, parse_decimal_or_zero, parse_whole_number
from marketlens.operators.ingest import conversion_label
from marketlens.schemas import ORDER_FEATURES

N_ORDER_FEATURES = 8
CSV_FIELDS = ["start", "open", "high", "low", "close", "volume", "trend"]
# Feature order of the converter: start, low, high, open, close, volume.
CONVERTER_FEATURES = ["start", "low", "high", "open", "close", "volume"]
LABELLED_DATASETS = ["train", "validation"]


def with_key_parts(lines: DataFrame) -> DataFrame:
    """Split ``object_key`` into provider, product, dataset and file name."""
    parts = F.split(F.col("object_key"), "/", -1)
    ok = F.size(parts) == 4
    return lines.select(
        "*",
        F.when(ok, parts[0]).alias("provider"),
        F.when(ok, parts[1]).alias("product_id"),
        F.when(ok, parts[2]).alias("dataset"),
        F.when(ok, parts[3]).alias("file_name"),
    )


def _blank(line: Column) -> Column:
    return F.trim(line) == ""


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of historical ``.csv`` objects, blanks and header lines removed, fields split."""
    keyed = with_key_parts(lines).where(
        (F.col("dataset") == "historical") & F.col("file_name").endswith(".csv")
    )
    fields = F.split(F.col("line"), ",", -1)
    with_fields = keyed.where(~_blank(F.col("line"))).withColumn("_f", fields)
    with_fields = with_fields.where(~F.col("_f")[0].eqNullSafe(F.lit("start")))
    return with_fields.select(
        "object_key", "line_no", "provider", "product_id", "line",
        *[F.try_element_at(F.col("_f"), F.lit(i + 1)).alias("_raw_" + f) for i, f in enumerate(CSV_FIELDS)],
    )


def read_feature_csv(lines: DataFrame) -> DataFrame:
    """Typed candle rows in the order the collector wrote them."""
    rows = csv_lines(lines)
    trend = F.col("_raw_trend")
    return rows.select(
        "object_key",
        "line_no",
        "provider",
        "product_id",
        parse_whole_number("_raw_start").alias("start"),
        *[parse_decimal("_raw_" + f).alias(f) for f in ["open", "high", "low", "close", "volume"]],
        F.when(trend != "", trend).alias("trend"),
    )


def trend_label(trend: Column) -> Column:
    return F.when(trend.eqNullSafe(F.lit("up")), 1).otherwise(0).cast("int")


def assemble_features(lines: DataFrame) -> DataFrame:
    """Candle feature vectors by name: start, low, high, open, close, volume."""
    rows = csv_lines(lines)
    return rows.select(
        "object_key",
        "line_no",
        trend_label(F.col("_raw_trend")).alias("label"),
        F.array(*[parse_decimal_or_zero("_raw_" + f) for f in CONVERTER_FEATURES]).alias("features"),
    )


def _finite_text_or_zero(c: Column) -> Column:
    return F.when(parse_decimal(c).isNotNull(), c).otherwise(F.lit("0"))


def csv_to_libsvm(lines: DataFrame) -> DataFrame:
    """LIBSVM line per candle CSV line: trend label, then features in converter order."""
    rows = csv_lines(lines)
    parts = [
        F.concat(F.lit(f"{i}:"), _finite_text_or_zero(F.col("_raw_" + f))) for i, f in enumerate(CONVERTER_FEATURES, 1)
    ]
    libsvm = F.concat_ws(" ", trend_label(F.col("_raw_trend")).cast("string"), *parts)
    return rows.select("object_key", "line_no", "provider", "product_id", libsvm.alias("libsvm"))


ORDER_FILE_KEY = ["provider", "product_id", "message_id"]


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of headerless CSV files: the eight order features by position, then the side.

    Files lie under ``provider=…/product_id=…/message_id=…``.  ``line_no``
    counts a file's records from 1; a quoted field may hold line breaks.
    """
    columns = [*ORDER_FEATURES, "side", *ORDER_FILE_KEY]
    reader = spark.read.schema(", ".join(f"{c} string" for c in columns)).option("multiLine", True).option("escape", '"')
    # A file is read whole by one task, so the ids grow in the order of its records.
    rows = reader.csv(folder).select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    line_no = F.row_number().over(Window.partitionBy("_file").orderBy("_at"))
    return rows.withColumn("line_no", line_no).drop("_file", "_at")


def orders_to_libsvm(orders: DataFrame) -> DataFrame:
    """LIBSVM line per order: 1 for a sale, else 0, then the eight order features."""
    parts = [F.concat(F.lit(f"{i}:"), F.coalesce(decimal_text_or_zero(f), F.lit("0"))) for i, f in enumerate(ORDER_FEATURES, 1)]
    libsvm = F.concat_ws(" ", conversion_label(F.col("side")).cast("string"), *parts)
    return orders.select("message_id", "line_no", "provider", "product_id", libsvm.alias("libsvm"))


def read_libsvm(lines: DataFrame, n_features: int = N_ORDER_FEATURES) -> DataFrame:
    """Label and fixed-width feature vector of every train/validation LIBSVM line.

    Absent indices, empty values (``7:``) and unreadable values give 0;
    indices outside ``1..n_features`` and tokens without ``:`` are ignored;
    the first occurrence of an index wins.
    """
    keyed = with_key_parts(lines).where(
        F.col("dataset").isin(*LABELLED_DATASETS) & F.col("file_name").endswith(".libsvm")
    )
    tokens = F.split(F.trim(F.col("line")), r"\s+", -1)
    parsed = keyed.where(~_blank(F.col("line"))).withColumn("_t", tokens).withColumn(
        "label", parse_decimal(F.col("_t")[0])
    ).where(F.col("label").isNotNull())
    pairs = F.transform(
        F.filter(F.slice(F.col("_t"), F.lit(2), F.size("_t")), lambda t: F.instr(t, ":") > 0),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("int").alias("i"),
            F.substring(t, F.instr(t, ":") + 1, F.length(t)).alias("v"),
        ),
    )
    with_pairs = parsed.withColumn("_p", pairs)
    features = F.transform(
        F.sequence(F.lit(1), F.lit(n_features)),
        lambda i: F.coalesce(
            parse_decimal(F.try_element_at(F.filter(F.col("_p"), lambda p: p["i"] == i), F.lit(1))["v"]),
            F.lit(0.0),
        ),
    )
    max_index = F.array_max(
        F.transform(F.col("_p"), lambda p: F.when((p["i"] >= 1) & (p["i"] <= n_features), p["i"]))
    )
    return with_pairs.select(
        "object_key",
        "line_no",
        "provider",
        "product_id",
        "dataset",
        "label",
        features.alias("features"),
        max_index.alias("max_index"),
    )


LIBSVM_COLUMNS = ["object_key", "line_no", "provider", "product_id", "dataset", "label", "features"]


def binary_samples(samples: DataFrame) -> DataFrame:
    """Samples whose label is exactly 0 or 1, with the label as an integer."""
    return samples.where(F.col("label").isin(0.0, 1.0)).withColumn("label", F.col("label").cast("int"))
