"""Ranked lexical search: the best documents for each query text, exactly.

A document is a sparse vector with one value per term, which grows with the
term's frequency and falls with the document's length; a query is a sparse
vector of term weights.  A document's score is their inner product.

Each task arranges its documents in ball trees.  A node knows the centre and
the radius of its documents' vectors, so no document below it can score more
than ``query . centre + |query| * radius``.  One radius over thousands of terms
is loose for a query of a few dozen, so a node also keeps a radius per term,
and the lower of the two bounds counts.  For each query the node with the
highest bound is opened first, and the search ends at the first bound that
cannot reach the best scores any more.  Bounds are rounded upwards and scores
are computed in integers, so the result equals that of scoring everything.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import slices
from marketlens.sources.stored import materialize

# Queries are answered in blocks of at most this many items and, but for one longer text, this many characters.
BLOCK_ITEMS = 256
BLOCK_CHARS = 1 << 18
# A tree holds at most this many documents and, but for its last document, this many values.
TREE_DOCUMENTS = 4096
TREE_VALUES = 2 << 20
# With very many terms, trees are smaller, so that their nodes hold about this many numbers.
TREE_CELLS = 4 << 20
LEAF_DOCUMENTS = 16
# Relative error allowed for in bounds; sums of a million products in doubles stay far below it.
ROUNDING = 1e-9

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z is lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items that have an id and a text, in blocks of bounded size."""
    block, chars = [], 0
    for row in items.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or chars + len(row["text"]) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
    if block:
        yield block


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which terms of ``vocabulary`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, found = [], []
                for text in part.column("text").to_pylist():
                    all_terms = terms(text)
                    sizes.append(len(all_terms))
                    found.append(Counter(filter(None, map(numbers, all_terms))))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array([list(x) for x in found], pa.list_(pa.int32())),
                        pa.array([list(x.values()) for x in found], pa.list_(pa.int32())),
                    ],
                    ["doc_id", "n_terms", "terms", "counts"],
                )

    numbers = {term: number + 1 for term, number in vocabulary.items()}.get  # from 1: zero stands for other terms
    ids = F.col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(ids, "text").mapInArrow(count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


class BallTree:
    """Balls around the vectors of some documents, given as runs of (term, value).

    Every node holds the documents ``order[low:high]``; its children, if any,
    hold the two halves.
    """

    def __init__(self, first: np.ndarray, term: np.ndarray, value: np.ndarray, width: int):
        self.first, self.term, self.value, self.width = first, term, value, width
        self.square = np.add.reduceat(value.astype(np.float64) ** 2, first[:-1])
        self.order = np.arange(len(first) - 1)
        self.low, self.high, self.children, centres, radii, tops = [], [], [], [], [], []
        waiting = [(0, len(self.order), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            if parent >= 0:
                self.children[parent].append(len(self.low))
            rows = self.order[low:high]
            terms_in, values_in, starts = self._entries(rows)
            centre = np.bincount(terms_in, values_in, width) / len(rows)
            toward = np.add.reduceat(centre[terms_in] * values_in, starts)
            away = self.square[rows] - 2 * toward + centre @ centre
            radii.append(math.sqrt(max(0.0, away.max()) + ROUNDING**1.25 * (self.square[rows].max() + centre @ centre)))
            centres.append(centre)
            top = np.zeros(width)
            np.maximum.at(top, terms_in, values_in)
            tops.append(top)
            self.low.append(low)
            self.high.append(high)
            self.children.append([])
            if len(rows) > LEAF_DOCUMENTS:
                # Between the document farthest from the centre and the one farthest from that.
                one = self._dense(rows[away.argmax()])
                to_one = np.add.reduceat(one[terms_in] * values_in, starts)
                other = self._dense(rows[(self.square[rows] - 2 * to_one).argmax()])
                side = np.add.reduceat((other - one)[terms_in] * values_in, starts)
                half = len(rows) // 2
                self.order[low:high] = rows[np.argpartition(side, half)]
                waiting += [(low, low + half, len(self.low) - 1), (low + half, high, len(self.low) - 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.term_radii = np.array(tops) - self.centres

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.first[rows + 1] - self.first[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(self.first[rows] - starts, sizes)
        return self.term[at], self.value[at], starts

    def _dense(self, row: int) -> np.ndarray:
        at = slice(self.first[row], self.first[row + 1])
        return np.bincount(self.term[at], self.value[at], self.width)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound of the score below each node (rows) for each query (columns), never too low."""
        size = np.sqrt((queries * queries).sum(axis=0))
        beyond = np.minimum(np.outer(self.radii, size), self.term_radii @ queries)
        return (self.centres @ queries + beyond) * (1 + ROUNDING) + 1

    def scores(self, node: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents below a node and their exact scores; ``query`` holds integers."""
        rows = self.order[self.low[node] : self.high[node]]
        terms_in, values_in, starts = self._entries(rows)
        return rows, np.add.reduceat(query[terms_in] * values_in, starts)


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, best: list[list[tuple[int, int]]], k: int) -> int:
    """Put the tree's best documents into ``best``, a heap of (score, -doc_id) per query; returns the leaves read."""
    bounds, leaves = tree.bounds(queries.astype(np.float64)), 0
    for number, heap in enumerate(best):
        bound, query = bounds[:, number], queries[:, number]
        nodes = [(-bound[0], 0)]
        # A bound equal to the lowest kept score still matters: ties go to the smaller doc_id.
        while nodes and (len(heap) < k or -nodes[0][0] >= heap[0][0]):
            _, node = heappop(nodes)
            for child in tree.children[node]:
                heappush(nodes, (-bound[child], child))
            if not tree.children[node]:
                leaves += 1
                rows, scores = tree.scores(node, query)
                for at in np.flatnonzero(scores >= (heap[0][0] if len(heap) == k else 1)):
                    found = (int(scores[at]), -int(ids[rows[at]]))
                    if len(heap) < k:
                        heappush(heap, found)
                    elif found > heap[0]:
                        heapreplace(heap, found)
    return leaves


def _trees(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of bounded size, one for each tree."""
    most = max(LEAF_DOCUMENTS, min(TREE_DOCUMENTS, LEAF_DOCUMENTS * TREE_CELLS // (2 * width)))
    held, values = [], 0
    for batch in batches:
        sizes = np.cumsum(np.diff(batch.column("terms").offsets.to_numpy()))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            room = most - sum(map(len, held))
            stop = min(start + room, max(start + 1, int(np.searchsorted(sizes, before + TREE_VALUES - values, side="right"))))
            held.append(batch.slice(start, stop - start))
            values += int(sizes[stop - 1] - before)
            start = stop
            if sum(map(len, held)) >= most or values >= TREE_VALUES:
                yield pa.Table.from_batches(held)
                held, values = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _rank_block(documents: DataFrame, block: list[tuple[int, str]], k: int) -> DataFrame:
    counted = [Counter(terms(text)) for _, text in block]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
    width = len(vocabulary)
    rows = materialize(term_counts(documents, vocabulary), "term_counts")
    total = rows.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, n_terms = total["documents"], total["terms"]
    held_by = {r["term"] - 1: r["count"] for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    queries = np.zeros((width, len(block)), dtype=np.int64)
    for number, found in enumerate(counted):
        for term, times in found.items():
            at = vocabulary[term]
            weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held_by.get(at, 0) + 1)))
            queries[at, number] = times * weight
    item_ids = np.array([item_id for item_id, _ in block], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in item_ids]
        for table in _trees(batches, width):
            table = table.combine_chunks()
            lists, counts = table.column("terms").chunk(0), table.column("counts").chunk(0)
            times = counts.flatten().to_numpy().astype(np.int64)
            sizes = np.diff(lists.offsets.to_numpy())
            long = np.array([25 + 75 * n * n_documents // n_terms for n in table.column("n_terms").to_pylist()])
            value = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(long, sizes))
            first = np.concatenate([[0], np.cumsum(sizes)])
            tree = BallTree(first, lists.flatten().to_numpy().astype(np.int64) - 1, value, width)
            search_tree(tree, table.column("doc_id").to_numpy(), queries, best, k)
        found = [(number, -doc, score) for number, heap in enumerate(best) for score, doc in heap]
        if found:
            number, doc, score = (np.array(x, dtype=np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(item_ids[number]), pa.array(doc), pa.array(score)], ["item", "item_id", "doc_id", "score"]
            )

    # A document without any of the terms, or without an id, cannot be returned.
    held = rows.where("size(terms) > 0 and doc_id is not null")
    found = held.mapInArrow(search, "item bigint, item_id bigint, doc_id bigint, score bigint")
    order = [F.desc("score"), F.asc("doc_id")]
    return (
        found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) of each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked
    by doc_id, and documents with score zero are left out.  A null or empty
    text has no terms and is never found; an item without terms gets no rows.
    Repeated rows of ``items`` count once, and items that share an id but not
    a text are answered one by one.  Repeated documents count and rank each
    by itself.  Documents without an id count in the statistics only.  Other
    columns are not carried, and an empty table gives no rows.
    """
    answers = None
    for block in _item_blocks(items):
        found = _rank_block(documents, block, k)
        answers = found if answers is None else answers.union(found)
    if answers is None:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return answers
