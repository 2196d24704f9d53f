"""Jobs over the stored bucket objects: reading, conversion, metrics, compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import KEY
from marketlens.operators import bucket as B
from marketlens.operators import metrics as X
from marketlens.operators import storage as S
from marketlens.operators.forests import tasks_for_groups
from marketlens.session import storage_for
from marketlens.sources.stored import materialize, next_version_path
from marketlens.sources.tables import read_table

GROUP = [*KEY, "dataset"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_lines")


def read_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candle rows of every historical CSV line."""
    return B.read_feature_csv(_lines(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named candle feature vectors of every historical CSV line."""
    return B.assemble_features(_lines(spark, data_dir))


def convert_csv_to_libsvm(
    spark: SparkSession, data_dir: str, output: str | None = None, products: DataFrame | None = None
) -> DataFrame:
    """Convert every historical CSV object to LIBSVM and store one object per source.

    With ``products`` (provider, product_id), only their objects are converted.

    Output objects go under ``provider=…/product_id=…/source=<name>.libsvm``
    in a new version folder of ``output``; the newest version replaces the
    earlier runs' output without deleting it.
    """
    converted = B.csv_to_libsvm(_lines(spark, data_dir))
    if products is not None:
        converted = converted.join(products, KEY, "left_semi")
    out = output or storage_for(spark, data_dir, "converted")
    name = F.regexp_replace(F.element_at(F.split("object_key", "/"), -1), r"\.csv$", ".libsvm")
    # Files take time by their number, not by their bytes, so the tasks that write them are not merged for being small.
    (
        converted.withColumn("source", name)
        .repartition(tasks_for_groups(spark), "object_key")
        .sortWithinPartitions("object_key", "line_no")
        .select("provider", "product_id", "source", "libsvm")
        .write.mode("errorifexists")
        .partitionBy("provider", "product_id", "source")
        .text(next_version_path(spark, out))
    )
    return converted


def convert_order_csv(
    spark: SparkSession, folder: str, output: str, products: DataFrame | None = None
) -> DataFrame:
    """Convert the order CSV files in ``folder`` to LIBSVM, one file per source file.

    The files go to a new version folder of ``output``, which replaces that
    of an earlier run.  With ``products`` (provider, product_id), only their
    files are converted.
    """
    converted = B.orders_to_libsvm(B.read_order_files(spark, folder))
    if products is not None:
        converted = converted.join(products, KEY, "left_semi")
    target = next_version_path(spark, output)
    (
        converted.repartition(tasks_for_groups(spark), *B.ORDER_FILE_KEY)
        .sortWithinPartitions(*B.ORDER_FILE_KEY, "line_no")
        .select(*B.ORDER_FILE_KEY, "libsvm")
        .write.partitionBy(*B.ORDER_FILE_KEY)
        .text(target)
    )
    return converted


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and eight-feature vector of every train and validation LIBSVM line."""
    return B.read_libsvm(_lines(spark, data_dir)).select(*B.LIBSVM_COLUMNS)


def scan_dataset(
    spark: SparkSession,
    data_dir: str,
    provider: str = "HARBOR",
    product_id: str = "BTC-USD",
    dataset: str = "train",
) -> DataFrame:
    """All lines of one provider, product and dataset, by exact key prefix."""
    return S.scan_prefix(_lines(spark, data_dir), provider, product_id, dataset)


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: int = S.DEFAULT_AS_OF, retention_days: int = S.RETENTION_DAYS
) -> DataFrame:
    """Keep or drop decision of every stored object."""
    return S.apply_retention(_lines(spark, data_dir), as_of, retention_days)


def compact_dataset(
    spark: SparkSession,
    data_dir: str,
    as_of: int = S.DEFAULT_AS_OF,
    retention_days: int = S.RETENTION_DAYS,
    target_bytes: int = S.TARGET_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Drop expired objects and rewrite each prefix into files near ``target_bytes``.

    The compacted files are written to a new folder per run; the source
    objects are only read.  Returns one row per written file.
    """
    lines = _lines(spark, data_dir)
    cutoff = F.timestamp_seconds(F.lit(S.retention_cutoff(as_of, retention_days)))
    kept = lines.where(F.col("last_modified") > cutoff)
    # Both the files and the report are made from this one packing.
    packed = materialize(S.pack_lines(kept, target_bytes), "packed_lines")
    out = output or storage_for(spark, data_dir, "compacted", uuid.uuid4().hex)
    parts = F.split(F.col("prefix"), "/", -1)
    placed = packed.join(kept.select("object_key", "line_no", "line", "last_modified"), ["object_key", "line_no"])
    (
        placed.select(
            parts[0].alias("provider"),
            parts[1].alias("product_id"),
            parts[2].alias("dataset"),
            "file_seq",
            "last_modified",
            "object_key",
            "line_no",
            "line",
        )
        .repartition("provider", "product_id", "dataset", "file_seq")
        .sortWithinPartitions("provider", "product_id", "dataset", "file_seq", "last_modified", "object_key", "line_no")
        .select("provider", "product_id", "dataset", "file_seq", "line")
        .write.mode("errorifexists")
        .partitionBy("provider", "product_id", "dataset", "file_seq")
        .text(out)
    )
    return S.file_summary(packed)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = B.binary_samples(B.read_libsvm(_lines(spark, data_dir)))
    score = X.fills_score(F.col("features"))
    return samples.withColumn("score", score).withColumn("prediction", X.classify(F.col("score")))


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholded stand-in score of every binary-labelled sample."""
    return _scored(spark, data_dir).select(
        "object_key", "line_no", "provider", "product_id", "dataset", "label", "score", "prediction"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correctly classified samples per product and dataset."""
    return X.accuracy(_scored(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per product and dataset."""
    return X.roc_auc(_scored(spark, data_dir), GROUP)


def roc_auc_approx(spark: SparkSession, data_dir: str, bins: int = X.APPROX_BINS) -> DataFrame:
    """ROC AUC per product and dataset from at most ``bins`` score levels."""
    return X.roc_auc_approx(_scored(spark, data_dir), GROUP, bins)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each product's validation samples."""
    validation = _scored(spark, data_dir).where(F.col("dataset") == "validation")
    return X.confusion_matrix(validation, KEY)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts, class balance, feature count and objects per product."""
    samples = B.read_libsvm(_lines(spark, data_dir))
    binary = F.col("label").isin(0.0, 1.0)
    train = binary & (F.col("dataset") == "train")
    # Every line tells which features the product has; only those with a class are samples.
    profile = samples.groupBy(*KEY).agg(
        F.count_if(train).alias("training_samples"),
        F.count_if(binary & (F.col("dataset") == "validation")).alias("validation_samples"),
        F.count_if(train & (F.col("label") == 1)).alias("train_positives"),
        F.max("max_index").cast("int").alias("feature_count"),
        F.countDistinct(F.when(binary, F.col("object_key"))).alias("objects"),
    )
    return profile.where("training_samples + validation_samples > 0")
