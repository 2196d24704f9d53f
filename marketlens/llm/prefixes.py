"""A prefix trie of conversations, with subtree totals by the Euler-tour technique.

A node stands for a sequence of opening turns, and its members are the
conversations that start with it.  Text and attention state computed for a
shared opening can be used for all its members, so each node also tells how
many tokens its subtree saves.

Walking around the trie enters and leaves every node once.  These arcs form a
linked list, whose order is found by pointer jumping: every arc repeatedly
adds its successor's distance to the end and takes over its successor.  The
totals of a subtree then are the difference of two prefix sums, at the
places where the walk leaves and enters its top node.  No step needs a whole
conversation, a node's members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.numbering import number_within
from marketlens.operators.sequence import sequence_within_group
from marketlens.sources.stored import materialize

# Running values are formed in blocks of this many rows and then carried from block to block.
BLOCK_ROWS = 1 << 14


def _running_sum(rows: DataFrame, place: str, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over all rows up to and including each one; ``place`` is gapless from 0."""
    rows = rows.withColumn("_block", F.floor(F.col(place) / BLOCK_ROWS))
    inside = Window.partitionBy("_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = rows.groupBy("_block").agg(*[F.sum(c).alias(c) for c in columns])
    before = blocks.select("_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    sums = {c: F.sum(c).over(inside) for c in columns}
    return rows.withColumns(sums).join(before, "_block").withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).drop(
        "_block", *[f"_{c}" for c in columns]
    )


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """Add ``key_1`` and ``key_2``, which identify the conversation's turns up to each one.

    Each turn is hashed with its place, so the hashes of a prefix can be
    combined in any order, and long conversations in blocks.
    """
    hashes = {f"key_{k}": F.xxhash64(F.lit(k), "depth", "role", "text") for k in (1, 2)}
    own = turns.withColumns({f"own_{name}": value for name, value in hashes.items()}).withColumn(
        "_block", F.floor(F.col("depth") / BLOCK_ROWS)
    )
    inside = Window.partitionBy("conv_id", "_block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "_block").agg(*[F.bit_xor(f"own_{name}").alias(name) for name in hashes])
    before = blocks.select("conv_id", "_block", *[F.bit_xor(name).over(earlier).alias(f"before_{name}") for name in hashes])

    def combined(name: str) -> Column:
        return F.col(name).bitwiseXOR(F.coalesce(f"before_{name}", F.lit(0)))

    within = own.withColumns({name: F.bit_xor(f"own_{name}").over(inside) for name in hashes})
    return within.join(before, ["conv_id", "_block"]).withColumns({name: combined(name) for name in hashes})


def list_places(links: DataFrame, size: int) -> DataFrame:
    """The place, from 0, of each element of a linked list of ``size`` elements.

    ``links`` holds (arc, next), with a null ``next`` at the end of the list.
    """
    ranks = materialize(links.select("arc", "next", F.col("next").isNotNull().cast("bigint").alias("ahead")), "ranks")
    # After each round, elements see twice as far.
    for _ in range(max(0, size - 1).bit_length()):
        onward = ranks.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("ahead").alias("more"))
        moved = ranks.where("next is not null").join(onward, "next").select(
            "arc", F.col("after").alias("next"), (F.col("ahead") + F.col("more")).alias("ahead")
        )
        ranks = materialize(moved.union(ranks.where("next is null")), "ranks")
    return ranks.select("arc", (F.lit(size - 1) - F.col("ahead")).alias("place"))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The arcs of the walk around the trie, as (arc, next).

    ``children`` numbers each parent's children from 0.  Entering a node is
    arc ``2 * node``, leaving it ``2 * node + 1``.
    """
    enter, leave = (lambda node: 2 * F.col(node)), (lambda node: 2 * F.col(node) + 1)
    following = children.select(F.col("node").alias("follower"), "parent", (F.col("place") - 1).alias("place"))
    onward = children.join(following, ["parent", "place"], "left").select(
        leave("node").alias("arc"), F.coalesce(enter("follower"), leave("parent")).alias("next")
    )
    down = children.where("place = 0").select(enter("parent").alias("arc"), enter("node").alias("next"))
    turn = nodes.join(children.select(F.col("parent").alias("node")).distinct(), "node", "left_anti").select(
        enter("node").alias("arc"), leave("node").alias("next")
    )
    end = nodes.where("depth = 0").select(leave("node").alias("arc"), F.lit(None).cast("bigint").alias("next"))
    return onward.unionByName(down).unionByName(turn).unionByName(end)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending, comma-joined conversation ids.

    A hash has to read its text in order, so one task reads all ids of a
    node; they stream through it, sorted by Spark.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(done), pa.array(found)], ["node", "ends_sha256"])

        node, state, done, found = None, None, [], []
        for batch in batches:
            for key, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if key == node:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append(node)
                    found.append(state.hexdigest())
                node, state = key, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield row()
                done, found = [], []
        if state:
            done, found = [node], [state.hexdigest()]
            yield row()

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations, one row per node.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by
    ``turn``, null first, then by role and text; a null role or text is
    empty, and repeated rows are turns of their own.  ``conversations``
    (conv_id) may name conversations without turns, which belong to the root
    alone.  Rows without a conv_id are left out, other columns are not
    carried, and without any conversation there are no rows.

    Returns conv_id (the smallest member, which with ``depth`` identifies the
    node), depth (turns from the root), parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes in the subtree, its top included), saved_tokens
    (over the subtree, the words of a node's last text times its members
    beyond the first) and ends_sha256 (of the comma-joined ids, ascending, of
    the conversations that end at the node).
    """
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    numbered = materialize(sequence_within_group(clean, "conv_id", ["turn", "role", "text"], "depth"), "turns")
    prefixes = materialize(
        _prefix_keys(numbered).select(
            "conv_id", "depth", "key_1", "key_2",
            F.col("key_1").bitwiseXOR(F.col("own_key_1")).alias("up_1"), F.col("key_2").bitwiseXOR(F.col("own_key_2")).alias("up_2"),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
        ),
        "prefixes",
    )
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    roots = ids.distinct().select(
        "conv_id", *[F.lit(0).cast("bigint").alias(name) for name in ("depth", "key_1", "key_2", "up_1", "up_2", "words")]
    )
    members = materialize(prefixes.union(roots), "members")
    key = ["depth", "key_1", "key_2"]
    nodes = materialize(
        members.groupBy(*key, "up_1", "up_2", "words")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    above = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
        F.col("key_1").alias("up_1"), F.col("key_2").alias("up_2"),
    )
    linked = materialize(nodes.where("depth > 0").join(above, ["depth", "up_1", "up_2"]).select("node", "parent", "parent_conv_id"), "linked")
    children = materialize(number_within(linked, "parent", ["node"], "place").select("node", "parent", "place"), "children")

    places = list_places(_tour(nodes, children), 2 * nodes.count())
    counts = children.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    top = nodes.join(linked, "node", "left").join(counts, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    top = materialize(top, "top")
    # A node's own values count where the walk enters it.
    own = top.select((2 * F.col("node")).alias("arc"), (F.col("n_children") == 0).cast("bigint").alias("leaves"), "saved")
    valued = materialize(places.join(own, "arc", "left").fillna(0, ["leaves", "saved"]), "tour")
    sums = _running_sum(valued, "place", ["leaves", "saved"])
    leaving = (F.col("arc") % 2) == 1
    totals = sums.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        *[F.sum(F.when(leaving, F.col(c)).otherwise(-F.col(c))).alias(f"below_{c}") for c in ("leaves", "saved")]
    )
    last = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    last = ids.distinct().join(last, "conv_id", "left").fillna(0, ["depth"])
    ends = last.join(members, ["conv_id", "depth"]).join(nodes.select(*key, "node"), key).select("node", "conv_id")
    return (
        top.join(totals, "node")
        .join(_digests(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            # The sum at the entry holds the node's own values, which belong to the subtree.
            (F.col("below_leaves") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
            (F.col("below_saved") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
