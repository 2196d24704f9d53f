"""Sharding by jump consistent hashing, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.numbering import number_within
from marketlens.sources.stored import materialize


def jump_shard(key: Column, shards: int) -> Column:
    """The shard 0 to ``shards - 1`` of a key.

    A key visits a rising chain of shards.  From shard ``b`` it jumps to
    ``floor((b + 1) / u)``, where ``u`` is a number in (0, 1] drawn by
    hashing the key with ``b``; its shard is the last one below ``shards``.
    The chain does not depend on the number of shards, so one more shard
    takes rows only into itself, about one in ``shards + 1``.  Null is a key
    like any other.
    """

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        onward = F.struct(
            state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).cast("bigint").alias("next")
        )
        return F.when(state["next"] < shards, onward).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    # Each jump goes up by one shard at least, so this many steps always reach the end.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes: shard, place in the shard, and shard after adding one more.

    One row per input row, with its key, ``size`` (UTF-8 bytes of the text
    and one for its end; a null text has none), ``text_crc32``, ``law``
    (``key``: the key and the number of shards decide), ``shard``, ``slot``
    (gapless from 0 in each shard) and ``grown_shard``.  Other columns are
    not carried.  An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = documents.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    numbered = number_within(materialize(placed, "shards"), "shard", [key, "text_crc32", "size"], "slot")
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
