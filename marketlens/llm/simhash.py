"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  For each segment, all values within a
small Hamming ball are looked up in a table; the other segments stay as they
are.  Two fingerprints at most ``2 r`` bits apart always meet at a value that
lies ``r`` bits or fewer from both, so balls of radius ``r`` find every link.
A table entry can be reached only by the fingerprints of its own ball, so no
entry grows with the data, and its fingerprints are linked in a chain instead
of in all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import slices
from marketlens.sources.stored import materialize

HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text's word shingles; zero without words."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes, both know only ASCII letters and white space
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each document; the fingerprint is a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = np.array([simhash(x, shingle) for x in part.column("text").to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"]
                )

    ids = F.col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def ball_masks(max_bits: int, segments: int = 2) -> list[int]:
    """Bit patterns that lead from a fingerprint to the table entries it looks up, as signed integers."""
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    width = 64 // segments
    masks = {0}
    for flips in range(1, max_bits // 2 + 1):
        for bits in combinations(range(64), flips):
            masks.add(sum(1 << bit for bit in bits))
    by_segment = sorted(masks, key=lambda m: ((m & -m).bit_length() // width, m))
    return [m - (1 << 64) if m >> 63 else m for m in by_segment]


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart, directly or through others."""
    masks = F.array(*[F.lit(m).cast("bigint") for m in ball_masks(max_bits)])
    looked_up = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("entry")
    )
    chain = Window.partitionBy("entry").orderBy("a")
    return (
        looked_up.withColumn("b", F.lag("a").over(chain))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group.  Null, empty and blank
    texts have fingerprint zero and are grouped like any other.  Exact copies
    share a fingerprint, so a large group of them is one node of the graph.
    Other columns are not carried; an empty table gives no rows.
    """
    marked = materialize(fingerprints(documents, shingle), "fingerprints")
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    linked = connected_components(fingerprint_links(firsts, max_bits))
    grouped = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = materialize(grouped.join(lowest, "component").select("fingerprint", "component_id"), "labels")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with the smallest doc_id of each group of near duplicates only.

    Rows that repeat a doc_id stay or go together; rows without one stay.
    """
    groups = near_duplicates(documents, shingle, max_bits)
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id"), "dropped")
    return documents.join(dropped, "doc_id", "left_anti")
