"""Gapless numbers within groups, also where one group holds most rows.

A window over a group would sort the whole group in one task.  Here every
group is dealt into parts by a hash of its order columns, each part is
numbered by itself, and the sizes of a group's earlier parts are added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 2000


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, which is never null.

    ``rows`` is read twice, so it should be a stored table.  The order is by
    hash of the ``order`` columns, then by the columns; they should tell rows
    apart, and rows equal in all of them get their numbers in any order.
    """
    total = rows.count()
    # The number of parts grows with the root of very large inputs, which keeps both a part and the table of parts small.
    parts = max(1, math.ceil(total / max(ROWS_PER_PART, math.isqrt(total))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select(group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        dealt.withColumn("_place", place)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_part", "_place", "_start")
    )
