"""Benchmark passages in documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item seed the search.
The longest match that overlaps no earlier one is marked, again and again,
so an item whose sentences were reordered is still covered.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Words, shingle_hashes, slices
from marketlens.sources.stored import materialize

ITEMS_PER_BLOCK = 20_000
_FILTER_BITS = 22


class ItemIndex:
    """The word runs of a block of benchmark items, by rolling hash."""

    def __init__(self, ids: list[int], texts: list[str | None], least: int):
        words = Words(pa.array(texts, pa.string()))
        self.ids, self.least = ids, least
        self.first = words.first
        runs = shingle_hashes(words.hashes(), least)
        at = np.flatnonzero(words.text[: len(runs)] == words.text[least - 1 :][: len(runs)])
        order = np.argsort(runs[at], kind="stable")
        self.hashes, self.at = runs[at][order], at[order]
        self.item = words.text[self.at]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def seeds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word of the texts, word of the items) where a shared run begins."""
        runs = shingle_hashes(words.hashes(), self.least)
        at = np.flatnonzero(self.maybe[runs >> np.uint64(64 - _FILTER_BITS)])
        at = at[words.text[at] == words.text[at + self.least - 1]]
        low = np.searchsorted(self.hashes, runs[at], side="left")
        n = np.searchsorted(self.hashes, runs[at], side="right") - low
        step = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), np.repeat(low, n) + step


def tile(matches: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Choose non-overlapping matches (text word, item word, length), the longest first.

    A match that overlaps chosen ones is cut down to its free parts; parts
    shorter than ``least`` words are dropped.
    """
    queue = [(-length, a, b) for a, b, length in matches]
    heapq.heapify(queue)
    used_a: set[int] = set()
    used_b: set[int] = set()
    tiles = []
    while queue:
        length, a, b = heapq.heappop(queue)
        free = [a + k not in used_a and b + k not in used_b for k in range(-length)]
        if all(free):
            tiles.append((a, b, -length))
            used_a.update(range(a, a - length))
            used_b.update(range(b, b - length))
            continue
        k = 0
        while k < len(free):
            stop = k
            while stop < len(free) and free[stop]:
                stop += 1
            if stop - k >= least:
                heapq.heappush(queue, (k - stop, a + k, b + k))
            k = stop + 1
    return tiles


def contaminations(texts: pa.Array, index: ItemIndex, coverage: float) -> list[tuple[int, int, float, int]]:
    """(text, item, share of the item's words covered, tiles) of the pairs that reach ``coverage``."""
    words = Words(texts)
    at, seed = index.seeds(words)
    if not len(at):
        return []
    item, place, text = index.item[seed], index.at[seed], words.text[at]
    order = np.lexsort((at, at - place, item, text))
    at, item, place, text = at[order], item[order], place[order], text[order]
    # Seeds one word apart on the same diagonal make up one longer match.
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) != 1) | (np.diff(place) != 1) | (np.diff(item) != 0) | (np.diff(text) != 0)
    first = np.flatnonzero(begins)
    length = np.diff(np.append(first, len(at))) + index.least - 1
    at, item, place, text = at[first], item[first], place[first], text[first]
    changes = np.flatnonzero((np.diff(item) != 0) | (np.diff(text) != 0)) + 1
    found = []
    for rows in np.split(np.arange(len(at)), changes):
        size = int(index.first[item[rows[0]] + 1] - index.first[item[rows[0]]])
        if length[rows].sum() < coverage * size:
            continue
        tiles = tile(list(zip(at[rows].tolist(), place[rows].tolist(), length[rows].tolist())), index.least)
        covered = sum(n for _, _, n in tiles) / size
        if covered >= coverage:
            found.append((int(text[rows[0]]), int(item[rows[0]]), covered, len(tiles)))
    return found


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8, least_words: int = 5
) -> DataFrame:
    """Pairs of ``documents`` (doc_id, text) and ``benchmark`` items (item_id, text) that they contain.

    Returns doc_id, item_id, coverage (the share of the item's words that
    lie in shared runs of ``least_words`` or more) and tiles (the number of
    such runs), for pairs that reach ``coverage``.  Items with fewer words,
    null or empty texts match nothing.  Repeated items each give their pairs.
    Benchmarks are taken in blocks of bounded size, each matched with all
    documents; an empty benchmark gives no rows.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text"), "items")
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, item_id bigint, coverage double, tiles int"
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([row["item_id"] for row in rows], [row["text"] for row in rows], least_words)
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    pairs = contaminations(part.column("text"), shared.value, coverage)
                    ids = part.column("doc_id")
                    columns = [
                        pa.array([ids[text].as_py() for text, *_ in pairs], pa.int64()),
                        pa.array([shared.value.ids[item] for _, item, *_ in pairs], pa.int64()),
                        pa.array([pair[2] for pair in pairs], pa.float64()),
                        pa.array([pair[3] for pair in pairs], pa.int32()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "tiles"])

        pairs = documents.mapInArrow(match, schema)
        found = pairs if found is None else found.union(pairs)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that contain a benchmark item."""
    found = materialize(benchmark_matches(documents, benchmark, **options).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti")
