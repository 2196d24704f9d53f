"""Numbering rows within groups without putting a whole group in one task.

``row_number()`` over a window partitioned by a group sends each group to a
single task; a group holding a third of all rows would then be sorted by
one core.  Here rows are range-partitioned on ``(group, order)``, so a hot
group spans many partitions.  Each partition numbers its rows locally (the
position in order within the partition and group); a small table of per-partition
group counts gives each (partition, group) its offset, which is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.stored import materialize


def _by_range(df: DataFrame, partitions: int | None, *cols) -> DataFrame:
    """Range-partition and store the rows with their partition number as ``_pid``.

    Range bounds come from a sample, so computing the partitioning twice may
    give two different ones.  The stored copy fixes it for all readers.
    """
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return materialize(ranged.withColumn("_pid", F.spark_partition_id()), "ranges")


def sequence_within_group(df: DataFrame, group: str, order: list[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``group`` following ``order`` (NULL groups numbered together)."""
    ranged = _by_range(df, partitions, F.col(group).asc_nulls_first(), *[F.col(c).asc() for c in order])
    place = F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order))
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_opid"), F.col(group).alias("_ogroup"), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    # The offsets table has one row per (partition, group) pair.  It is joined
    # without a hint: adaptive execution measures it and broadcasts it when it
    # is small.  The match is null-safe, so rows without a group are numbered
    # among themselves.
    cond = (F.col("_pid") == F.col("_opid")) & F.col(group).eqNullSafe(F.col("_ogroup"))
    joined = ranged.withColumn("_pos", place).join(offsets, cond, "left")
    return joined.withColumn(name, (F.col("_before") + F.col("_pos")).cast("bigint")).drop(
        "_pid", "_pos", "_before", "_opid", "_ogroup"
    )


def running_total(
    df: DataFrame, group: list[str], order: str, value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the group up to and including this one.

    ``order`` must be unique within a group (as after aggregating by it).
    Rows are range-partitioned on ``(group, order)``; each range partition
    sums its own rows in order (a window over ``(partition, group)``, so a
    hot group is spread over many tasks), and the totals of earlier
    partitions of the same group are added from a small offsets table.
    """
    ranged = _by_range(df, partitions, *[F.col(c).asc_nulls_first() for c in group], F.col(order).asc())
    local_w = Window.partitionBy("_pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(local_w))
    totals = ranged.groupBy("_pid", *group).agg(F.sum(value).alias("_part"))
    before_w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_part").over(before_w), F.lit(0))).select(
        F.col("_pid").alias("_opid"), *[F.col(c).alias("_o_" + c) for c in group], "_before"
    )
    cond = F.col("_pid") == F.col("_opid")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col("_o_" + c))
    out = local.join(offsets, cond, "left").withColumn(name, F.col("_local") + F.col("_before"))
    return out.drop("_pid", "_local", "_opid", "_before", *["_o_" + c for c in group])
