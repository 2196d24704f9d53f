"""Bucket housekeeping: retention, prefix scans and compaction into target-size files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marketlens.session import ship_python_package

RETENTION_DAYS = 60
TARGET_BYTES = 1_000_000
DEFAULT_AS_OF = 1751328000  # 2025-07-01 00:00 UTC


def retention_cutoff(as_of: int, retention_days: int) -> int:
    return as_of - retention_days * 86400


def apply_retention(lines: DataFrame, as_of: int = DEFAULT_AS_OF, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Keep flag per object: last modified strictly after ``as_of - retention``."""
    cutoff = F.timestamp_seconds(F.lit(retention_cutoff(as_of, retention_days)))
    objects = lines.groupBy("object_key").agg(
        F.max("last_modified").alias("last_modified"), F.count(F.lit(1)).alias("line_count")
    )
    return objects.withColumn("keep", F.col("last_modified") > cutoff)


def scan_prefix(lines: DataFrame, provider: str, product_id: str, dataset: str) -> DataFrame:
    """Every line of the objects under ``provider/product_id/dataset/`` (pushed to the scan)."""
    prefix = f"{provider}/{product_id}/{dataset}/"
    return lines.where(F.col("object_key").startswith(prefix)).select(
        "object_key", "line_no", "line", "last_modified"
    )


PACKED_SCHEMA = StructType(
    [
        StructField("prefix", StringType()),
        StructField("object_key", StringType()),
        StructField("line_no", IntegerType()),
        StructField("file_seq", IntegerType()),
        StructField("bytes", LongType()),
    ]
)


def _pack(batches: Iterator[pd.DataFrame], target: int) -> Iterator[pd.DataFrame]:
    """Greedy packing over a stream sorted by prefix and line order.

    The state (current prefix, file number, bytes in the file) carries
    across Arrow batches, so a prefix of any size streams through in
    constant memory.
    """
    prefix, seq, used = None, 0, 0
    for batch in batches:
        sizes = batch["bytes"].to_numpy(dtype=np.int64)
        prefixes = batch["prefix"].to_numpy()
        seqs = np.empty(len(batch), dtype=np.int32)
        for i in range(len(batch)):
            size = int(sizes[i])
            if prefixes[i] != prefix:
                prefix, seq, used = prefixes[i], 1, size
            elif used + size <= target:
                used += size
            else:
                seq, used = seq + 1, size
            seqs[i] = seq
        yield pd.DataFrame(
            {
                "prefix": batch["prefix"],
                "object_key": batch["object_key"],
                "line_no": batch["line_no"].astype("int32"),
                "file_seq": seqs,
                "bytes": sizes,
            }
        )


def pack_lines(lines: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Assign every kept non-blank line to a file of its prefix.

    Lines of a prefix, in ``(last_modified, object_key, line_no)`` order,
    fill a file while it stays within ``target_bytes`` (UTF-8 bytes plus a
    newline per line).  Prefixes are hash-partitioned and sorted within
    partitions, then packed by a streaming pass per partition.
    """
    parts = F.split(F.col("object_key"), "/", -1)
    prefix = F.concat_ws("/", parts[0], parts[1], parts[2])
    sized = lines.where(F.trim(F.col("line")) != "").select(
        prefix.alias("prefix"),
        "object_key",
        "line_no",
        "last_modified",
        (F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    ordered = sized.repartition("prefix").sortWithinPartitions("prefix", "last_modified", "object_key", "line_no")
    ship_python_package(lines.sparkSession)
    cols = ordered.select("prefix", "object_key", "line_no", "bytes")
    return cols.mapInPandas(lambda it: _pack(it, target_bytes), PACKED_SCHEMA)


def file_summary(packed: DataFrame) -> DataFrame:
    parts = F.split(F.col("prefix"), "/", -1)
    return packed.groupBy("prefix", "file_seq").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("bytes").alias("bytes")
    ).select(
        parts[0].alias("provider"),
        parts[1].alias("product_id"),
        parts[2].alias("dataset"),
        "file_seq",
        "line_count",
        F.col("bytes").cast("bigint").alias("bytes"),
    )
