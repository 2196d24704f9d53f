"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most ``capacity`` tokens.  How pieces share
sequences depends on their lengths alone, so the driver plans over a table
of length counts, which has at most ``capacity`` rows however many documents
there are.  Pieces then look up their place by length and rank.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.numbering import number_within
from marketlens.llm.words import slices
from marketlens.sources.stored import materialize

# The vocabulary as merge ranks.  It gives the same ids as the JSON definition of this tokenizer, in a third of the time.
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits text before merging, and the one special string that it reads as a single id.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_IDS = {"<|endoftext|>": 50256}
END_ID = 2
_encodings: dict[int, tiktoken.Encoding] = {}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per Python worker."""
    key = zlib.crc32(ranks)
    if key not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[key] = tiktoken.Encoding(
            f"ranks-{key}", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_IDS
        )
    return _encodings[key]


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity`` if it is cut."""
    first = length if length <= capacity else length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(documents: DataFrame, ranks_file: str, capacity: int) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut the ids, each document's end id included, into pieces."""
    with open(ranks_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], dtype="<u4")
                    for number, (start, length) in enumerate(cut(len(ids), capacity)):
                        rows.append((doc_id, number, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, schema)


class Bins:
    """A number of sequences filled alike: ``held`` lists (length, copies) in order."""

    def __init__(self, count: int, gap: int, held: list[tuple[int, int]]):
        self.count, self.gap, self.held = count, gap, held

    def filled(self, count: int, length: int, copies: int) -> Bins:
        """Take ``count`` of these sequences out and put ``copies`` more pieces into each."""
        self.count -= count
        return Bins(count, self.gap - length * copies, [*self.held, (length, copies)])


def plan_bins(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Plan sequences for ``counts`` pieces of each length.

    At most two pieces above a third of the capacity fit together.  Each of
    these, longest first, is matched with the longest other one that fits.
    The smaller ones, longest first, go where they leave the smallest gap.
    """
    left = {length: n for length, n in counts.items() if n}
    large = sorted(length for length in left if 3 * length > capacity)
    planned: list[Bins] = []
    while large:
        longest = large[-1]
        at = bisect.bisect_right(large, capacity - longest) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[at - 1] if at else None
        if partner is None:
            pairs, held = left[longest], [(longest, 1)]
        elif partner == longest:
            pairs, held = left[longest] // 2, [(longest, 2)]
        else:
            pairs, held = min(left[longest], left[partner]), [(longest, 1), (partner, 1)]
        planned.append(Bins(pairs, capacity - sum(length * n for length, n in held), held))
        for length, n in held:
            left[length] -= pairs * n
            if not left[length]:
                large.remove(length)

    by_gap: dict[int, list[Bins]] = {}
    for bins in planned:
        by_gap.setdefault(bins.gap, []).append(bins)
    for length in sorted((x for x in left if left[x]), reverse=True):
        rest = left[length]
        while rest:
            gap = min((g for g in by_gap if g >= length), default=None)
            if gap is None:
                gap = capacity
                by_gap[gap] = [Bins(-(-rest // (capacity // length)), capacity, [])]
            bins, fit = by_gap[gap][-1], gap // length
            full = min(bins.count, rest // fit)
            new = bins.filled(full, length, fit) if full else bins.filled(1, length, rest)
            rest -= new.count * new.held[-1][1]
            by_gap.setdefault(new.gap, []).append(new)
            if not bins.count:
                by_gap[gap].remove(bins)
                if not by_gap[gap]:
                    del by_gap[gap]
    return [bins for same in by_gap.values() for bins in same]


def lookup_table(planned: list[Bins]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), sorted by length and rank."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for bins in planned:
        offset = 0
        for length, copies in bins.held:
            rank = ranks.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            ranks[length] = rank + bins.count * copies
            offset += length * copies
        sequence += bins.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, ranks_file: str | None = None, capacity: int = 1024) -> DataFrame:
    """Pack all ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (its document's
    ids before it), length, ids_crc32 (of the little-endian 32-bit ids),
    sequence_id and offset.  A document ends with its end id, so a null or
    empty text takes one token.  Longer documents than ``capacity`` are cut,
    and nothing is dropped.  Other columns are not carried; an empty table
    gives no rows.
    """
    pieces = materialize(token_pieces(documents, ranks_file or default_ranks(), capacity), "pieces")
    # One row per length: at most ``capacity`` rows.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(lookup_table(plan_bins(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, copies, sequences, offsets = places.value.T
        starts = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.empty(len(length), dtype=np.int64)
            for value in np.unique(length):
                mine = length == value
                rows = slice(starts[value], starts[value + 1])
                at[mine] = starts[value] + np.searchsorted(firsts[rows], rank[mine], side="right") - 1
            step = rank - firsts[at]
            sequence = sequences[at] + step // copies[at]
            offset = offsets[at] + step % copies[at] * length
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "rank").mapInArrow(place, schema)
