"""Stored tables that jobs append to or replace, kept idempotent.

Without a table format such as Delta, a replaced table is written as a new
numbered version folder; readers take the highest version that finished
(Spark's ``_SUCCESS`` marker).  Appends are made idempotent by writing only
rows whose key is not stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or index file through the cluster file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _versions(spark: SparkSession, path: str) -> list[int]:
    done = []
    for name in list_children(spark, path):
        if name.startswith("version=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def finished_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders of the versions under ``path`` that were written completely, by number."""
    return {n: f"{path}/version={n:06d}" for n in _versions(spark, path)}


def latest_version(spark: SparkSession, path: str) -> int:
    versions = _versions(spark, path)
    return versions[-1] if versions else 0


def read_versioned(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The latest finished version of a replaced table, or an empty frame."""
    version = latest_version(spark, path)
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{path}/version={version:06d}")


def next_version_path(spark: SparkSession, path: str) -> str:
    """A new version's folder.  Unfinished versions, left by a stopped job, keep their numbers."""
    taken = [int(name.split("=", 1)[1]) for name in list_children(spark, path) if name.startswith("version=")]
    return f"{path}/version={max(taken, default=0) + 1:06d}"


def write_versioned(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its folder.

    Replacing a table never deletes anything: readers take the newest
    finished version, and earlier versions stay as they were.
    """
    target = next_version_path(df.sparkSession, path)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


PRUNE_VALUES_LIMIT = 1000


def _prune_to_batch(stored: DataFrame, batch: DataFrame, partition_by: list[str]) -> DataFrame:
    """Restrict a partitioned store to the partition values present in the batch.

    One bounded collect (checked with a limit) fetches the batch's distinct
    values of the leading partition columns; a batch touching more
    partitions than that reads the whole store.
    """
    lead = partition_by[:2]
    values = batch.select(*lead).distinct().limit(PRUNE_VALUES_LIMIT + 1).collect()
    if len(values) > PRUNE_VALUES_LIMIT:
        return stored
    for i, column in enumerate(lead):
        wanted = sorted({r[i] for r in values if r[i] is not None})
        stored = stored.where(F.col(column).isin(wanted) if wanted else F.lit(False))
    return stored


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored yet.

    A rerun over the same input therefore adds nothing.  For a partitioned
    store, the key check reads only the partitions the batch touches, and
    the partition columns join with the key (a key's rows share them), so a
    small batch never scans the whole history.  ``df`` should be cheap to
    recompute or already materialised.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path)
        probe = list(key)
        if partition_by:
            stored = _prune_to_batch(stored, df, partition_by)
            probe += [c for c in partition_by if c not in key]
        fresh = df.join(stored.select(*probe), probe, "left_anti")
    else:
        fresh = df
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a new folder in the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    a single time; the written copy survives lost executors.  A filter on a
    column of ``partition_by`` then reads only the matching rows' files.
    """
    from marketlens.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
