"""A quality classifier trained on weak labels.

Several heuristic labellers, and reviewers where they have seen a document,
vote on whether a document is junk or toxic.  Expectation maximisation
estimates how accurate each labeller is, without a truth to compare with.
The resulting posterior labels train one linear scorer over hashed words for
each of the two faults, and the scorers judge every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Words, mix, shingle_hashes, slices

HASH_BITS = 18
# Words are hashed whole and by their first bytes, which stand for a word's stem.
STEM_BYTES = (None, 6, 4)
# How words look: the share of a text's words, or phrases, with each sign, and that from which a labeller calls it junk.
SIGNS = {"symbol_end": 0.05, "capitals": 0.1, "repeated_neighbour": 0.1, "repeated_phrase": 0.3}
# Long texts repeat many words by chance, but few phrases of this many words.
PHRASE = 5
FAULTS = ("junk", "toxic")

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#$%&*+<=>@\\^_`{|}~!"))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)


def _count(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[end] - total[start]


def signs(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The share of each text's words with each of ``SIGNS``, as (texts, signs)."""
    texts = len(words.first) - 1
    upper = _count(_UPPER[words.data], words.start, words.end)
    lower = _count(_LOWER[words.data], words.start, words.end)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    phrases = shingle_hashes(hashes, PHRASE)
    inside = words.text[: len(phrases)] == words.text[len(words) - len(phrases) :]
    phrases, text = phrases[inside], words.text[: len(phrases)][inside]
    order = np.lexsort((phrases, text))
    seen = np.zeros(len(phrases), dtype=bool)
    seen[order[1:]] = (phrases[order][1:] == phrases[order][:-1]) & (np.diff(text[order]) == 0)
    size = np.diff(words.first)
    marks = (_SYMBOL[words.data[words.end - 1]], (upper >= 2) & (lower == 0), again)
    shares = [np.bincount(words.text, mark, texts) / np.maximum(1, size) for mark in marks]
    return np.stack([*shares, np.bincount(text, seen, texts) / np.maximum(1, size - PHRASE + 1)], axis=1)


def hashed(words: Words) -> list[np.ndarray]:
    """A feature number for each word and each way to hash it."""
    shift = np.uint64(64 - HASH_BITS)
    return [(mix(words.hashes(size) + np.uint64(k + 1)) >> shift).astype(np.int64) for k, size in enumerate(STEM_BYTES)]


def counted(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs with their weight, which grows with the logarithm of the count."""
    pairs, n = np.unique((text << HASH_BITS) | feature, return_counts=True)
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1), np.log1p(n)


def weak_labels(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row has the fault, from votes 1 (yes), 0 (no) and -1 (none given).

    Labellers are taken as independent given the truth.  Each round
    estimates how often a labeller says yes with and without the fault, and
    from that the truth anew.
    """
    given, yes = votes >= 0, votes == 1
    belief = np.where(yes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        share = (belief.sum() + 1) / (len(belief) + 2)
        logit = np.full(len(belief), np.log(share / (1 - share)))
        for k in range(votes.shape[1]):
            known, said = given[:, k], yes[:, k]
            hit = (belief[said].sum() + 0.5) / (belief[known].sum() + 1)
            slip = ((1 - belief[said]).sum() + 0.5) / ((1 - belief[known]).sum() + 1)
            logit += np.where(said, np.log(hit / slip), np.where(known, np.log((1 - hit) / (1 - slip)), 0.0))
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def _telling(text: np.ndarray, feature: np.ndarray, belief: np.ndarray, ratio: float, least: int) -> np.ndarray:
    """The features found ``ratio`` times as often in texts with the fault, and in ``least`` of them."""
    size = 1 << HASH_BITS
    with_fault = np.bincount(feature, belief[text], size)
    without = np.bincount(feature, 1 - belief[text], size)
    odds = (with_fault + 0.5) / (belief.sum() + 1) / ((without + 0.5) / ((1 - belief).sum() + 1))
    return (with_fault >= least) & (odds > ratio)


class Scorer:
    """A logistic model over hashed words and signs."""

    def __init__(self, text, feature, weight, shown: np.ndarray, belief: np.ndarray, rounds: int = 300):
        used = _telling(text, feature, belief, ratio=3, least=8)
        mine = used[feature]
        text, feature, weight = text[mine], feature[mine], weight[mine]
        self.words = np.zeros(1 << HASH_BITS)
        self.signs = np.zeros(shown.shape[1])
        self.base = -2.0
        # Gradient descent with a step of its own for each weight.
        squares = [np.full(self.words.shape, 1e-8), np.full(self.signs.shape, 1e-8), 1e-8]
        for _ in range(rounds):
            score = np.bincount(text, weight * self.words[feature], len(belief)) + shown @ self.signs + self.base
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - belief) / len(belief)
            steps = [
                np.bincount(feature, weight * error[text], len(self.words)) + 1e-5 * self.words,
                error @ shown + 1e-5 * self.signs,
                error.sum(),
            ]
            squares = [s + g * g for s, g in zip(squares, steps)]
            self.words -= 0.3 * steps[0] / np.sqrt(squares[0])
            self.signs -= 0.3 * steps[1] / np.sqrt(squares[1])
            self.base -= 0.3 * steps[2] / np.sqrt(squares[2])

    def score(self, words: Words, features: list[np.ndarray], shown: np.ndarray) -> np.ndarray:
        total = shown @ self.signs + self.base
        for feature in features:
            telling = self.words[feature] != 0
            text, feature, weight = counted(words.text[telling], feature[telling])
            total = total + np.bincount(text, weight * self.words[feature], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sample(documents: DataFrame, labels: DataFrame, sample_rows: int) -> list:
    """Features of about ``sample_rows`` reviewed documents, chosen by hash; of unreviewed ones if none is reviewed."""
    seen = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (1 - F.col("quality")).cast("int").alias("junk"),
        F.col("toxic").cast("int").alias("toxic"),
    ).where("doc_id is not null").dropDuplicates(["doc_id"])
    reviewed = seen.count()
    share = min(1.0, sample_rows / max(1, reviewed or documents.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    drawn = documents.where(chosen).join(seen.where(chosen), "doc_id", "inner" if reviewed else "left")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                found = [counted(words.text, feature) for feature in hashed(words)]
                text, feature, weight = (np.concatenate(c) for c in zip(*found))
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(len(part) + 1)).astype(np.int32)
                shown = signs(words, words.hashes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("junk"),
                        part.column("toxic"),
                        pa.ListArray.from_arrays(ends, pa.array(feature[order].astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(weight[order].astype(np.float32))),
                        pa.array(list(shown), pa.list_(pa.float64())),
                    ],
                    ["junk", "toxic", "feature", "weight", "signs"],
                )

    schema = "junk int, toxic int, feature array<int>, weight array<float>, signs array<double>"
    return drawn.select("text", "junk", "toxic").mapInArrow(describe, schema).toArrow()


def fit_scorers(documents: DataFrame, labels: DataFrame, sample_rows: int) -> dict[str, Scorer]:
    """Fit one scorer per fault on a bounded sample."""
    sample = _sample(documents, labels, sample_rows).combine_chunks()
    rows = len(sample)
    lists = sample.column("feature").combine_chunks() if rows else pa.array([], pa.list_(pa.int32()))
    text = np.repeat(np.arange(rows), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    feature = lists.flatten().to_numpy().astype(np.int64)
    weight = sample.column("weight").combine_chunks().flatten().to_numpy() if rows else np.empty(0)
    shown = np.array(sample.column("signs").to_pylist(), dtype=float).reshape(rows, len(SIGNS))
    review = {f: sample.column(f).fill_null(-1).to_numpy().astype(np.int64) for f in FAULTS}

    votes = {"junk": [shown[:, k] >= least for k, least in enumerate(SIGNS.values())], "toxic": []}
    # Word lists of toxic texts are learned from two halves of the reviewed rows, which makes two labellers that overlap.
    for half in (0, 1):
        known = (review["toxic"] >= 0) & (np.arange(rows) % 2 == half)
        mine = known[text]
        listed = _telling(text[mine], feature[mine], np.where(known, review["toxic"] == 1, 0.0), ratio=25, least=5)
        votes["toxic"].append(np.bincount(text, listed[feature], rows) >= 2)
    scorers = {}
    for fault in FAULTS:
        belief = weak_labels(np.stack([*(v.astype(int) for v in votes[fault]), review[fault]], axis=1))
        scorers[fault] = Scorer(text, feature, weight, shown, belief)
    return scorers


def _judge(documents: DataFrame, labels: DataFrame, sample_rows: int):
    """A function that cuts batches into parts and gives each with its scores by fault."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_scorers(documents, labels, sample_rows))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                features, shown = hashed(words), signs(words, words.hashes())
                yield part, [shared.value[fault].score(words, features, shown) for fault in FAULTS]

    return judge


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """Score every document of ``documents`` (doc_id, text), its whole text read.

    ``labels`` (doc_id, quality, toxic) holds reviews of some documents:
    quality 1 is good, toxic 1 is toxic, null is no opinion.  Returns doc_id
    and the probabilities ``junk`` and ``toxic``.  The scorers are fitted on
    at most about ``sample_rows`` documents.  Null and empty texts have no
    sign of a fault and are judged by the scorers' base rate.  Without
    reviews only the heuristics are learned from, which know no toxic words.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    judge = _judge(documents, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in judge(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, scores)], ["doc_id", *FAULTS])

    return documents.mapInArrow(score, "doc_id bigint, junk double, toxic double")


def good(scores: DataFrame) -> DataFrame:
    """The rows of ``scores`` that show neither fault."""
    return scores.where("junk < 0.5 and toxic < 0.5")


def keep_good(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """``documents`` without those that the classifier rejects, judged and kept in one pass over the rows."""
    judge = _judge(documents, labels, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in judge(batches):
            yield part.filter(pa.array(np.max(scores, axis=0) < 0.5))

    return documents.mapInArrow(keep, documents.schema)
