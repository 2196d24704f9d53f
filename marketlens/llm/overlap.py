"""Documents whose word shingles overlap almost entirely, by signature trees.

A document is the set of its word shingles, and two documents link if their
sets share at least a given part of their union (Jaccard similarity).

1. Equal sets are merged first, so exact copies cost nothing further.
2. Every set is cut into more segments, by hash, than linked sets of its size
   can have different shingles, so these always have equal segments.  The
   documents with an equal segment form a family, named after its smallest
   document.  A segment holds several shingles, so documents that just share a
   common line or passage rarely meet.
3. Within families, signature trees find the links.  A leaf is a document with
   a bitmap of its shingles; an inner node holds the OR of its bitmaps and the
   range of its sizes.  Pairs of nodes are descended together and dropped as
   soon as no documents below them can overlap enough, or when all of them are
   linked already.  Pairs of leaves are compared shingle by shingle.

A family too large for one task is dealt into parts that have some documents
in common.  What is linked to the bulk of the family after that needs no
further comparison; each of the other documents is compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import Words, mix, shingle_hashes, slices
from marketlens.sources.stored import materialize

# Each cut serves sizes from some number up to 3/2 of it.
CUT_RANGE = (3, 2)
# A segment with this many shingles is unlikely to equal that of an unrelated document.
STRONG_SHINGLES = 3
# Shingles that one part of a family holds, and bytes of text after which a new tree is begun.
PART_SHINGLES = 1 << 20
TREE_BYTES = 1 << 20
# Documents that all parts of a large family have in common.
SHARED_DOCUMENTS = 32
FANOUT = 8
# Bits in a bitmap per shingle of an average document.
BITS_PER_SHINGLE = 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes; a text with fewer words has one shingle."""
    words = Words(texts)
    hashes = words.hashes()
    runs = shingle_hashes(hashes, size)
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= size:
            yield np.unique(runs[low : high - size + 1])
        else:
            yield shingle_hashes(hashes[low:high], high - low) if high > low else hashes[:0]


def _segments(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """The cuts that a set of ``size`` shingles needs: an id, the number of segments, and how many may be spared.

    A cut serves all pairs whose smaller set has a size within its range.
    Linked sets differ in fewer shingles than a cut has segments, so more
    segments than may be spared are equal in both.
    """
    low = 1
    while low <= size:
        high = max(low + 1, low * CUT_RANGE[0] // CUT_RANGE[1])
        if 100 * (high - 1) >= percent * size:
            differing = (high - 1) * (100 - percent) // percent
            spared = 2 + differing // 8
            yield low, differing + 1 + spared, spared
        low = high


def shingle_segments(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a 128-bit identity of its set, and keys of parts of the set.

    Sets that differ but overlap by ``percent`` of their union have a key in common.
    """

    def keys(found: np.ndarray) -> np.ndarray | None:
        if 100 * len(found) < percent * (len(found) + 1):
            return None  # too small to link with any set but its equals
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
        parts = []
        for cut, segments, spared in _segments(len(found), percent):
            edges = np.arange(1, segments, dtype=np.uint64) * np.uint64((1 << 64) // segments)
            ends = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
            own = sums[ends[1:]] - sums[ends[:-1]]
            key = mix(own + mix(np.arange(segments, dtype=np.uint64) + np.uint64(cut << 32)))
            # Segments with few shingles are equal in many unrelated sets; they are left out as long as enough others stay.
            strong = np.diff(ends) >= STRONG_SHINGLES
            parts.append(key[strong] if segments - strong.sum() <= spared else key)
        return np.concatenate(parts).view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), size))
                sums = np.array([x.sum(dtype=np.uint64) for x in sets], dtype=np.uint64)
                mixes = np.array([np.bitwise_xor.reduce(x) for x in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(sums.view(np.int64)),
                        pa.array(mixes.view(np.int64)), pa.array([keys(x) for x in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_1", "set_2", "segments"],
                )

    ids = F.col("doc_id").cast("bigint").alias("doc_id")
    columns = "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, segments array<bigint>"
    return documents.select(ids, "text").mapInArrow(describe, columns)


class SignatureTree:
    """A tree over shingle sets; ``levels[0]`` are the sets, and each node above stands for FANOUT below it."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        # Similar sets mostly share their smallest hashes, so they come to lie side by side.
        self.order = sorted(range(len(sets)), key=lambda k: (*sets[k][:2].tolist(), len(sets[k])))
        self.sets = [sets[k] for k in self.order]
        size = np.array([len(x) for x in self.sets], dtype=np.int64)
        bits = max(64, 1 << int(BITS_PER_SHINGLE * size.mean()).bit_length())
        marks = np.zeros((len(sets), bits), dtype=bool)
        marks[np.repeat(np.arange(len(sets)), size), np.concatenate(self.sets) & np.uint64(bits - 1)] = True
        bitmap = np.packbits(marks, axis=1).view(np.uint64)
        # Shingles of a set beyond its number of bits, which a common bit may stand for as well.
        extra = size - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmap, size, size, extra)]
        while len(self.levels[-1][0]) > 1:
            bitmap, least, most, extra = self.levels[-1]
            at = np.arange(0, len(bitmap), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(extra, at),
            ))
        self.group = np.arange(len(sets))

    def _can_link(self, level: int, a: np.ndarray, b: np.ndarray, above: int) -> np.ndarray:
        """Whether sets below nodes ``a`` of ``level`` and ``b`` of level ``above`` may overlap enough."""
        (map_a, least_a, most_a, extra_a), (map_b, least_b, most_b, extra_b) = self.levels[level], self.levels[above]
        can = (100 * most_a[a] >= self.percent * least_b[b]) & (100 * most_b[b] >= self.percent * least_a[a])
        at = np.flatnonzero(can)
        step = max(1, (1 << 20) // map_a.shape[1])
        for low in range(0, len(at), step):
            some = at[low : low + step]
            x, y = a[some], b[some]
            left = map_a[x]
            if level == 0:
                # A bit that only the one set has stands for one shingle or more that the others lack.
                overlap = least_a[x] - np.bitwise_count(left & ~map_b[y]).sum(axis=1, dtype=np.int64)
            else:
                overlap = np.bitwise_count(left & map_b[y]).sum(axis=1, dtype=np.int64) + np.minimum(extra_a[x], extra_b[y])
            can[some] = (100 + self.percent) * overlap >= self.percent * (least_a[x] + least_b[y])
        return can

    def _linked(self, a: int, b: int) -> bool:
        one, other = self.sets[a], self.sets[b]
        both = len(one) + len(other) - len(np.union1d(one, other))
        return 100 * both >= self.percent * (len(one) + len(other) - both)

    def _find(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = self.group[self.group[node]]
            node = self.group[node]
        return node

    def _ranges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest group below each node of each level."""
        while (self.group[self.group] != self.group).any():
            self.group = self.group[self.group]
        ranges = [(self.group, self.group)]
        for level in self.levels[:-1]:
            at = np.arange(0, len(level[0]), FANOUT)
            ranges.append((np.minimum.reduceat(ranges[-1][0], at), np.maximum.reduceat(ranges[-1][1], at)))
        return ranges

    def links(self) -> list[tuple[int, int]]:
        """Links between the given sets that connect all linked ones, directly or through others."""
        found, ranges = [], self._ranges()
        top = len(self.levels) - 1
        # Pairs of nodes: the first on one level, the second on the same or the next one up.
        waiting = [(top, top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, above, a, b = waiting.pop()
            if len(a) > 4096:
                waiting += [(level, above, a[4096:], b[4096:]), (level, above, a[:4096], b[:4096])]
                continue
            low = np.minimum(ranges[level][0][a], ranges[above][0][b])
            high = np.maximum(ranges[level][1][a], ranges[above][1][b])
            apart = low < high
            a, b = a[apart], b[apart]
            can = self._can_link(level, a, b, above)
            a, b = a[can], b[can]
            if above == 0:
                new = False
                for x, y in zip(a.tolist(), b.tolist()):
                    one, other = self._find(x), self._find(y)
                    if one != other and self._linked(x, y):
                        self.group[max(one, other)] = min(one, other)
                        found.append((self.order[x], self.order[y]))
                        new = True
                if new:
                    ranges = self._ranges()
            elif len(a):
                # Open the upper of the two nodes, or the first if they are level.
                opened, kept = (a, b) if level == above else (b, a)
                inner = (opened[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                kept = np.repeat(kept, FANOUT)
                inside = inner < len(self.levels[above - 1][0])
                inner, kept = inner[inside], kept[inside]
                if level == above:
                    waiting.append((level - 1, above, inner, kept))
                else:
                    half = kept <= inner  # each pair once
                    waiting.append((level, level, kept[half], inner[half]))
        return found


def _family_links(units: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked documents that share a unit; ``units`` holds (unit, doc_id)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link() -> pa.RecordBatch:
            pairs = SignatureTree(sets, percent).links() if len(sets) > 1 else []
            a, b = ([ids[pair[k]] for pair in pairs] for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        sets, ids, seen, held, last = [], [], set(), 0, None
        for batch in batches:
            for part in slices(batch, "text"):
                lengths = part.column("text").cast(pa.large_string()).nbytes // len(part)
                rows = zip(part.column("unit").to_pylist(), part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size))
                for unit, doc_id, found in rows:
                    if unit != last and held >= TREE_BYTES:
                        yield link()
                        sets, ids, seen, held = [], [], set(), 0
                    last = unit
                    key = (doc_id, len(found), int(found.sum(dtype=np.uint64)))
                    if len(found) and key not in seen:  # a document may belong to several families of a tree
                        seen.add(key)
                        sets.append(found)
                        ids.append(doc_id)
                        held += lengths
        yield link()

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    together = units.join(texts, "doc_id").repartition("unit").sortWithinPartitions("unit")
    return together.select("unit", "doc_id", "text").mapInArrow(search, "a bigint, b bigint")


def _families(first: DataFrame) -> DataFrame:
    """(family, doc_id, n_shingles): the documents that share a segment with the family's smallest document."""
    held = first.select("doc_id", "n_shingles", F.explode("segments").alias("segment"))
    shared = held.groupBy("segment").agg(
        F.min("doc_id").alias("family"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who")
    )
    # Many segments belong to the same documents; one of them is enough.
    shared = shared.where("n > 1").groupBy("family", "n", "who").agg(F.min("segment").alias("segment"))
    return held.join(shared.select("segment", "family"), "segment").select("family", "doc_id", "n_shingles").distinct()


def linked_documents(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` % common shingles of ``size`` words.

    Returns one row per document: doc_id, n_shingles (distinct ones) and
    component_id, the smallest doc_id of its group.  A text with fewer words
    has one shingle, the whole text; a null, empty or blank text has none and
    stays alone.  Rows that share a doc_id are one document to the links.
    Other columns are not carried, and an empty table gives no rows.
    """
    described = materialize(shingle_segments(documents, size, percent), "segments")
    identity = ["n_shingles", "set_1", "set_2"]
    equal = materialize(described.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id")), "equal")
    first = described.where("segments is not null").join(
        equal.withColumnRenamed("first_id", "doc_id"), [*identity, "doc_id"], "left_semi"
    )
    families = materialize(_families(first.distinct()), "families")
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("n"))
    large = materialize(
        sizes.where(F.col("total") > PART_SHINGLES).select("family", "n", F.ceil(F.col("total") / PART_SHINGLES).alias("parts")), "large"
    )

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    in_all = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < SHARED_DOCUMENTS
    parts = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).when(
        in_all, F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    ).otherwise(F.array(part))
    dealt = families.join(large, "family", "left").select("family", "doc_id", F.explode(parts).alias("part"))
    links = materialize(_family_links(dealt.select(F.xxhash64("family", "part").alias("unit"), "doc_id"), documents, size, percent), "links")
    groups = materialize(connected_components(links), "groups")

    in_large = families.join(large.select("family", "parts"), "family").join(groups, F.col("doc_id") == F.col("node"), "left")
    in_large = materialize(in_large.select("family", "parts", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "in_large")
    counts = in_large.groupBy("family", "component").count()
    bulk = counts.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("bulk"))
    placed = in_large.join(bulk, "family").withColumn("apart", F.col("component") != F.col("bulk"))
    rest = placed.where("apart").groupBy("family").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("rests"))
    placed = materialize(placed.join(rest, "family"), "placed")
    if not placed.isEmpty():
        every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
        across = placed.select("family", "doc_id", part.alias("part"), F.explode(every("rests")).alias("rest"))
        apart = placed.where("apart").select(
            "family", "doc_id", F.explode(every("parts")).alias("part"), F.pmod(F.xxhash64("doc_id"), F.col("rests")).alias("rest")
        )
        units = across.union(apart).distinct().select(F.xxhash64("family", "part", "rest").alias("unit"), "doc_id")
        links = links.union(_family_links(units, documents, size, percent))
        groups = materialize(connected_components(links), "groups")

    ids = materialize(
        equal.join(groups, F.col("first_id") == F.col("node"), "left").select(*identity, F.coalesce("component", "first_id").alias("component_id")), "ids"
    )
    return described.join(ids, identity, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
