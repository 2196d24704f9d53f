"""Passages that several documents share, found by compact windows.

A passage's signature is the smallest hash of its word shingles.  All
passages of a document that have the same one form a compact window: they
lie within its ends and contain its pivot, the shingle with that hash.  The
windows are the nodes of a Cartesian tree over the hashes, so a document has
few of them, though it has very many passages.

1. Equal texts are merged first, so exact copies cost nothing further.
2. However a passage is edited, similar ones keep a run of equal words of some
   length (``equal_words``).  Equal runs have equal signatures, so only runs
   within windows whose signature several texts have are looked up.
3. The holders of a run are compared word by word with the first of them.
   Those that no links connect after that are compared with each other, so two
   documents that are alike only to each other are found too.
4. A run that many documents hold is mostly a common line or one word over and
   over.  Before its holders are compared with each other, those drop out of
   which no passage consists of shingles that documents not linked to them
   have as well.
5. The others are compared in small parts first.  That links most of those that
   are alike, and only documents that still are not linked are compared with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import Words, mix, powers, shingle_hashes, slices
from marketlens.sources.stored import materialize

SHINGLE = 5
# The lowest bits of a signature hold the number of its hash function.
FUNCTION_BITS = 4
# About this many holders of a run are compared with each other before those still unconnected are compared with all.
FEW_HOLDERS = 8


def compact_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(left, pivot, right) of all compact windows that hold passages of ``least`` shingles or more.

    ``starts`` and ``ends`` are the texts' ranges in ``hashes``, in order.
    The smallest hash of a range is its pivot, and the ranges on either side
    of it are cut in the same way.  All ranges of a level are worked through
    at once.  Of equal hashes a scattered one is taken, not the first, so
    that long repetitions are halved and not worn down one by one.
    """
    bits = max(1, int(len(hashes)).bit_length())
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    spread = 0x9E3779B1
    back = np.uint64(pow(spread, -1, 1 << bits))
    place = np.arange(len(hashes) + 1, dtype=np.uint64) * np.uint64(spread) & mask
    keyed = (np.append(hashes, np.uint64(0)) >> shift << shift) | place
    found = []
    long = ends - starts >= least
    left, right = starts[long], ends[long]
    while len(left):
        lowest = np.minimum.reduceat(keyed, np.stack([left, right], axis=1).ravel())[::2]
        pivot = (lowest * back & mask).astype(np.int64)
        found.append((left, pivot, right))
        left, right = np.stack([left, pivot + 1], axis=1).ravel(), np.stack([pivot, right], axis=1).ravel()
        long = right - left >= least
        left, right = left[long], right[long]
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))


def equal_words(least_words: int, similarity: float) -> int:
    """The length of a run of equal words that any two similar passages of ``least_words`` or more have in common.

    With ``gaps`` edits there is one more run than edits, and each edit
    costs both passages ``SHINGLE - 1`` shingles or more.  This holds for
    passages in which no run of ``SHINGLE - 1`` words stands twice; those that
    repeat themselves throughout have longer equal runs.
    """
    least = least_words - SHINGLE + 1
    if similarity >= 1:
        return least_words
    shortest = least
    for gaps in range(1, least):
        by_edits = similarity / (1 - similarity) * 2 * (SHINGLE - 1) * gaps
        by_length = 2 * similarity * least / (1 + similarity)
        shortest = min(shortest, math.ceil(max(by_edits, by_length) / (gaps + 1) - 1e-9))
    return max(1, shortest) + SHINGLE - 1


def _function(shingles: np.ndarray, k: int) -> np.ndarray:
    """The shingles' hashes under hash function ``k``."""
    return mix(shingles + np.uint64(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def text_windows(documents: DataFrame, run_words: int, functions: int) -> DataFrame:
    """Each text's number of words, a 128-bit identity of them, and the signatures of its compact windows."""
    least = run_words - SHINGLE + 1
    mask = np.uint64((1 << FUNCTION_BITS) - 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                hashes = words.hashes()
                size = np.diff(words.first)
                place = powers(int(size.max()) + 1)[np.arange(len(words)) - words.first[words.text]]
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * place, dtype=np.uint64)]) for h in (hashes, mix(hashes))]
                shingles = shingle_hashes(hashes, SHINGLE)
                starts = words.first[:-1]
                ends = np.maximum(starts, words.first[1:] - SHINGLE + 1)
                texts, signatures = [], []
                for k in range(functions):
                    own = _function(shingles, k)
                    left, pivot, _ = compact_windows(own, starts, ends, least)
                    texts.append(words.text[left])
                    signatures.append((own[pivot] & ~mask) | np.uint64(k))
                text, signature = np.concatenate(texts), np.concatenate(signatures)
                order = np.lexsort((signature, text))
                text, signature = text[order], signature[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (signature[1:] != signature[:-1])
                text, signature = text[new], signature[new].view(np.int64)
                offsets = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(size.astype(np.int32)),
                        *(pa.array((x[words.first[1:]] - x[words.first[:-1]]).view(np.int64)) for x in sums),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signature)),
                    ],
                    ["doc_id", "words", "text_1", "text_2", "signatures"],
                )

    return documents.mapInArrow(describe, "doc_id bigint, words int, text_1 bigint, text_2 bigint, signatures array<bigint>")


def _densest(shared: np.ndarray, similarity: float, least: int) -> tuple[int, int]:
    """The best-scoring range of ``least`` entries or more of which ``similarity`` are shared, without unshared ends."""
    if len(shared) < least:
        return 0, 0
    total = np.concatenate([[0.0], np.cumsum(np.where(shared, 1 - similarity, -similarity))])
    lowest = np.minimum.accumulate(total[: len(total) - least])
    gain = total[least:] - lowest
    end = int(np.argmax(gain))
    if gain[end] < 0:
        return 0, 0
    start = int(np.argmin(total[: end + 1]))
    inside = np.flatnonzero(shared[start : end + least])
    return start + int(inside[0]), start + int(inside[-1]) + 1


def _widest_gap(shared: np.ndarray) -> tuple[int, int] | None:
    """The longest run of unshared entries between shared ones."""
    places = np.flatnonzero(shared)
    steps = np.diff(places)
    if not len(steps) or steps.max() == 1:
        return None
    k = int(np.argmax(steps))
    return int(places[k]) + 1, int(places[k + 1])


def _over_runs(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` applied over every run of ``size`` values, by doubling; ``join`` may see a value twice."""
    width = 1
    while 2 * width <= size:
        values = join(values[:-width], values[width:])
        width *= 2
    return join(values[: len(values) - (size - width)], values[size - width :])


def _run_hashes(shingles: np.ndarray, size: int) -> np.ndarray:
    return _over_runs(shingles, size, lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b))


def _equal_run(a: np.ndarray, b: np.ndarray, least: int) -> tuple | None:
    """The first run of ``least`` shingles or more that is the same in both, as a passage."""
    if min(len(a), len(b)) < least:
        return None
    one, other = _run_hashes(a, least), _run_hashes(b, least)
    common = np.flatnonzero(np.isin(one, other))
    if not len(common):
        return None
    start, begin = int(common[0]), int(np.argmax(other == one[common[0]]))
    size = min(len(a) - start, len(b) - begin)
    size = int(np.argmin(np.append(a[start : start + size] == b[begin : begin + size], False)))
    return start, start + size, begin, begin + size, 1.0


def shared_passages(one: np.ndarray, other: np.ndarray, least_words: int, similarity: float) -> list[tuple]:
    """(start, end, start in other, end in other, similarity) of the passages that two runs of word hashes share.

    Similarity is the share of distinct shingles that both passages have.  A
    stretch may hold several passages that lie apart in the other text: it is
    narrowed to what one place there holds, and else split at its widest gap.
    Without a gap, as in repeated words, it is searched for an equal run.
    """
    a, b = (shingle_hashes(words.astype(np.uint64), SHINGLE) for words in (one, other))
    shared = np.isin(a, b)
    least = least_words - SHINGLE + 1

    def verified(start: int, end: int) -> tuple | None:
        while end - start >= least:
            begin, stop = _densest(np.isin(b, a[start:end]), similarity, least)
            if stop - begin < least:
                return None
            mine, theirs = np.unique(a[start:end]), np.unique(b[begin:stop])
            common = len(np.intersect1d(mine, theirs, assume_unique=True))
            alike = common / (len(mine) + len(theirs) - common)
            if alike >= similarity:
                return start, end, begin, stop, alike
            low, high = _densest(np.isin(a[start:end], theirs), similarity, least)
            if high - low == end - start:
                return None
            start, end = start + low, start + high
        return None

    found = []
    todo = [(0, len(a))]
    while todo:
        low, high = todo.pop()
        start, end = (low + k for k in _densest(shared[low:high], similarity, least))
        if start == end:
            continue
        passage, gap = verified(start, end), _widest_gap(shared[start:end])
        if not passage and not gap and (equal := _equal_run(a[start:end], b, least)):
            passage = (start + equal[0], start + equal[1], *equal[2:])
        if passage:
            start, end, begin, stop, alike = passage
            found.append((start, end + SHINGLE - 1, begin, stop + SHINGLE - 1, alike))
        elif gap:
            start, end = start + gap[0], start + gap[1]
        todo += [(low, start), (end, high)]
    return found


def shared_windows(windows: DataFrame) -> DataFrame:
    """The windows (doc_id, signature) whose signature several documents have."""
    held = windows.groupBy("signature").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return windows.join(held.where("first_id < last_id").select("signature"), "signature")


def run_holders(documents: DataFrame, matched: DataFrame, run_words: int, functions: int) -> DataFrame:
    """Families of documents that hold the same runs of ``run_words`` words.

    Returns family, first_id (its smallest document), holders, doc_id, and the
    range ``start`` to ``end`` of the runs in that document.  Runs with the
    same holders make one family.  Equal runs have equal signatures, so only
    runs whose signatures are all in ``matched`` count.
    """
    least = run_words - SHINGLE + 1
    mask = np.uint64((1 << FUNCTION_BITS) - 1)
    known = matched.groupBy("doc_id").agg(F.collect_set("signature").alias("known"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                shingles = shingle_hashes(words.hashes(), SHINGLE)
                if len(shingles) < least:
                    continue
                signatures = np.unique(part.column("known").flatten().to_numpy()).view(np.uint64)
                at = np.arange(len(shingles) - least + 1)
                at = at[at + run_words <= words.first[words.text[at] + 1]]
                for k in range(functions):
                    lowest = _over_runs(_function(shingles, k), least, np.minimum)[at]
                    at = at[np.isin((lowest & ~mask) | np.uint64(k), signatures)]
                if not len(at):
                    continue
                # A run that stands in a text several times gives one row, from the first place to the last.
                run, text = _run_hashes(shingles, least)[at], words.text[at]
                order = np.lexsort((at, run, text))
                run, text, at = run[order], text[order], at[order]
                new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (text[1:] != text[:-1])))
                last = np.append(new[1:], len(run)) - 1
                text = text[new]
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                columns = [
                    run[new].view(np.int64), ids[text], (at[new] - words.first[text]).astype(np.int32),
                    (at[last] - words.first[text] + run_words).astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "doc_id", "start", "end"])

    found = materialize(documents.join(known, "doc_id").mapInArrow(runs, "run bigint, doc_id bigint, start int, end int"), "runs")
    who = F.sum(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 32) - 1)))
    held = found.groupBy("run").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("holders"), who.alias("who")
    )
    held = held.where("first_id < last_id").select(
        "run", "first_id", "holders", F.xxhash64("first_id", "last_id", "holders", "who").alias("family")
    )
    return found.join(held, "run").groupBy("family", "first_id", "holders", "doc_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _cut_out(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The hashed words of each wanted range (doc_id, pair, first, start, end), which may reach beyond the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                hashes = (words.hashes() >> np.uint64(32)).astype("<u4")
                start = words.first[:-1] + part.column("start").to_numpy()
                end = np.minimum(words.first[:-1] + part.column("end").to_numpy(), words.first[1:])
                cuts = pa.array([hashes[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("member_id", "first_id", "is_first", "start")), cuts],
                    ["member_id", "first_id", "is_first", "start", "words"],
                )

    schema = "member_id bigint, first_id bigint, is_first boolean, start int, words binary"
    return documents.join(wanted, "doc_id").mapInArrow(cut, schema)


def compared(documents: DataFrame, pairs: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """The passages that pairs (doc_id, first_id) share in and around the given ranges."""
    # Beyond the outermost equal runs a passage needs no more words than this to reach its least length.
    around = 2 * least_words
    reach = lambda start, end: [F.greatest(F.col(start) - around, F.lit(0)).alias("start"), (F.col(end) + around).alias("end")]
    member = F.col("doc_id").alias("member_id")
    wanted = pairs.select("doc_id", member, "first_id", F.lit(False).alias("is_first"), *reach("start", "end")).union(
        pairs.select("first_id", member, "first_id", F.lit(True), *reach("first_start", "first_end"))
    )
    cuts = materialize(_cut_out(documents, wanted), "cuts")
    ours = cuts.where("not is_first").select("member_id", "first_id", "start", "words")
    theirs = cuts.where("is_first").select(
        "member_id", "first_id", F.col("start").alias("first_start"), F.col("words").alias("first_words")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "first_id", "first_start", "first_end", "similarity"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                one, other = (np.frombuffer(row[c], dtype="<u4") for c in ("words", "first_words"))
                at, first_at = row["start"], row["first_start"]
                for start, end, begin, stop, alike in shared_passages(one, other, least_words, similarity):
                    rows.append((row["member_id"], at + start, at + end, row["first_id"], first_at + begin, first_at + stop, alike))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    schema = "doc_id bigint, start int, end int, first_id bigint, first_start int, first_end int, similarity double"
    return ours.join(theirs, ["member_id", "first_id"]).mapInArrow(verify, schema)


def _may_share(shingles: np.ndarray, known: np.ndarray, similarity: float, least: int) -> bool:
    """Whether a passage of ``least`` shingles or more may have ``similarity`` of its distinct shingles in ``known``.

    Distinct shingles are counted exactly in the first ``least`` places of a
    passage.  Beyond them, the count of known ones may be too high and that of
    the others too low, so no such passage is missed.
    """
    n = len(shingles)
    if n < least:
        return False
    shared = np.isin(shingles, known)
    at, before = np.arange(n), np.full(n, -1)
    order = np.argsort(shingles, kind="stable")
    again = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    before[order[again + 1]] = order[again]
    value = np.where(shared, 1 - similarity, -similarity)
    # A place counts in the windows that begin after the shingle's last place before it.
    begin = np.maximum(np.maximum(before, at - least) + 1, 0)
    change = np.bincount(begin, value, n + 1) - np.bincount(at + 1, value, n + 1)
    inside = np.cumsum(change)[: n - least + 1]
    total = np.append(0.0, np.cumsum(np.where(np.where(shared, before < at - least, before < 0), value, 0.0)))[least:]
    beyond = np.maximum.accumulate(total[::-1])[::-1] - total
    return bool((inside + beyond).max() > -1e-6)


def _common_texts(documents: DataFrame, ids: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Those of the documents ``ids`` (doc_id, component) that may share a passage with one of another component.

    They have a passage of which ``similarity`` or more of the shingles are in other components too.
    """
    least = least_words - SHINGLE + 1

    def each(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            shingles = shingle_hashes(words.hashes(), SHINGLE).view(np.int64)
            for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                yield part.column("doc_id")[row].as_py(), shingles[low : max(low, high - SHINGLE + 1)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (doc_id, shingles), component in zip(each(batch), batch.column("component").to_pylist()):
                own = np.unique(shingles)
                columns = [np.full(len(own), doc_id), np.full(len(own), component), own]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "component", "shingle"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("known")
            kept = [
                doc_id for row, (doc_id, shingles) in enumerate(each(batch))
                if _may_share(shingles, known[row].values.to_numpy(), similarity, least)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64())], ["doc_id"])

    held = materialize(documents.join(ids, "doc_id").mapInArrow(spread, "doc_id bigint, component bigint, shingle bigint"), "held")
    across = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    known = held.join(across.select("shingle"), "shingle").groupBy("doc_id").agg(F.collect_set("shingle").alias("known"))
    return documents.join(known, "doc_id").mapInArrow(check, "doc_id bigint").distinct()


def _apart(holders: DataFrame, links: DataFrame) -> DataFrame:
    """The holders of runs whose holders ``links`` do not connect yet, with their components."""
    groups = connected_components(links.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    crowd = holders.join(groups, F.col("doc_id") == F.col("node"), "left")
    crowd = materialize(crowd.select("family", "doc_id", "start", "end", F.coalesce("component", "doc_id").alias("component")), "crowd")
    apart = crowd.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return materialize(crowd.join(apart, "family", "left_semi"), "crowd")


def _pairs_within(crowd: DataFrame, together: int | None = None) -> DataFrame:
    """Pairs of unconnected holders of a run, with their ranges: all, or those in parts of about ``together`` holders."""
    # Holders linked to most others of their family already need no comparison among themselves.
    sizes = crowd.groupBy("family", "component").count()
    families = sizes.groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("bulk"),
        (F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.sum("count") / together)), F.lit(0))) if together else F.lit(1))
        .cast("bigint").alias("parts"),
    )
    # Parts are halves of halves, so mostly the same documents meet in all their families.
    dealt = crowd.join(families, "family").select(
        "family", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "component", "bulk", F.struct("doc_id", "start", "end").alias("spot")
    )
    one = dealt.where("component <> bulk").select("family", "part", F.col("component").alias("own"), F.col("spot").alias("one"))
    pairs = one.join(dealt, ["family", "part"]).where("own <> component and (component = bulk or one.doc_id < spot.doc_id)")
    return (
        pairs.select(F.greatest("one", "spot").alias("later"), F.least("one", "spot").alias("earlier"))
        .groupBy(F.col("later.doc_id").alias("doc_id"), F.col("earlier.doc_id").alias("first_id"))
        .agg(
            F.min("later.start").alias("start"), F.max("later.end").alias("end"),
            F.min("earlier.start").alias("first_start"), F.max("earlier.end").alias("first_end"),
        )
    )


def _remaining_links(
    documents: DataFrame, holders: DataFrame, links: DataFrame, least_words: int, similarity: float
) -> DataFrame:
    """``links`` and those between holders of a run that they do not connect yet."""
    crowd = _apart(holders.where("holders > 2 and doc_id <> first_id"), links)
    common = _common_texts(documents, crowd.select("doc_id", "component").distinct(), least_words, similarity)
    crowd = materialize(crowd.join(common, "doc_id"), "crowd")
    for together in (FEW_HOLDERS, None):
        if crowd.isEmpty():
            break
        pairs = materialize(_pairs_within(crowd, together), "pairs")
        links = materialize(links.union(compared(documents, pairs, least_words, similarity)), "links")
        if together:
            crowd = _apart(crowd.drop("component"), links)
    return links


def repeated_passages(documents: DataFrame, least_words: int = 50, similarity: float = 0.8, functions: int = 2) -> DataFrame:
    """Passages of ``least_words`` or more that documents share with an earlier one.

    Returns doc_id, start, end, first_id, first_start, first_end, similarity
    and component_id: words ``start`` to ``end`` (exclusive) of a document
    match those of an earlier one, mostly the one with the smallest doc_id
    that holds the passage.  Documents that share a passage are linked
    directly or through others, and component_id is the smallest doc_id that
    such links reach from both of a row's documents.  A copy of a whole text has one row, which names the
    first copy.  More hash ``functions`` rule out more runs before they are
    looked up; the result does not depend on them.  Texts are null, empty or
    too short without harm: they have no windows.  Passages repeated within
    one document only are not reported.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    run_words = equal_words(least_words, similarity)
    texts = materialize(text_windows(documents, run_words, functions).where(F.col("words") >= run_words), "texts")
    identity = ["words", "text_1", "text_2"]
    firsts = texts.groupBy(*identity).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    firsts = firsts.where("first_id < last_id").drop("last_id")
    copies = materialize(texts.join(firsts, identity).where("doc_id <> first_id").select("doc_id", "first_id", "words"), "copies")
    windows = texts.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("signatures").alias("signature"))

    holders = materialize(run_holders(documents, shared_windows(windows), run_words, functions), "holders")
    owner = holders.where("doc_id = first_id").select("family", F.col("start").alias("first_start"), F.col("end").alias("first_end"))
    lowest, highest = ([f(c).alias(c) for c in names] for f, names in ((F.min, ("start", "first_start")), (F.max, ("end", "first_end"))))
    pairs = holders.where("doc_id <> first_id").join(owner, "family").groupBy("doc_id", "first_id").agg(*lowest, *highest)
    links = materialize(compared(documents, materialize(pairs, "pairs"), least_words, similarity), "links")
    links = _remaining_links(documents, holders, links, least_words, similarity)
    nothing, whole = F.lit(0), F.col("words")
    equal = copies.where(whole >= least_words).select(
        "doc_id", nothing.alias("start"), whole.alias("end"), "first_id", nothing.alias("first_start"), whole.alias("first_end"),
        F.lit(1.0).alias("similarity"),
    )
    links = materialize(links.union(equal).distinct(), "links")
    groups = connected_components(links.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    return links.join(groups, "doc_id").select(*links.columns, "component_id")
