"""Secrets in texts: fixed rules, and credential formats learned from what the rules find.

The values that the rules find are labelled credentials.  A prefix tree of
them, with counts, is folded into a probabilistic automaton by merging
states whose continuations do not differ significantly.  Every other long
token is then scored by how likely the automaton is to produce its format.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import slices

# Rules by kind: a pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
LEARNED = "format"
KINDS = [*RULES, LEARNED]
# Tokens as long as the shortest credentials that the formats are learned from.
CANDIDATE = rf"[A-Za-z0-9+/_.=-]{{{min(least for _, _, least in RULES.values())},}}"
SPANS = "array<struct<kind: string, start: int, end: int>>"

# A pattern whose least length is part of it finds the same matches as one that is filtered afterwards, and skips faster.
_COMPILED = {
    "assign": re.compile(RULES["assign"][0], re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_CANDIDATE = re.compile(CANDIDATE)
_END = "$"
# Digits, hexadecimal letters and other letters, in either case; punctuation stands for itself.
_CLASSES = str.maketrans(
    {chr(c): "0" for c in range(48, 58)}
    | {chr(c): "a" if c < 103 else "g" for c in range(97, 123)}
    | {chr(c): "A" if c < 71 else "G" for c in range(65, 91)}
)


def rule_matches(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, secret) of the matches of each rule, by start and then kind as listed."""
    found = []
    for order, (kind, (_, group, least)) in enumerate(RULES.items()):
        for match in _COMPILED[kind].finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, match.end(), kind, match[group]))
    return [(start, end, kind, secret) for start, _, end, kind, secret in sorted(found)]


class FormatModel:
    """A probabilistic automaton over character classes, learned from labelled credentials."""

    def __init__(self, secrets: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        for secret in secrets:
            state = 0
            for symbol in secret.translate(_CLASSES):
                self.seen[state][symbol] = self.seen[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                state = self.next[state][symbol]
            self.seen[state][_END] = self.seen[state].get(_END, 0) + 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        scores = sorted(self.score(secret) for secret in secrets)
        # All but one in a hundred of the labelled credentials reach this score.
        self.least = scores[len(scores) // 100] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states continue alike, by Hoeffding's bound, and so do the states that they lead to."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            if not n or not m:
                continue
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(symbol, 0) / n - self.seen[b].get(symbol, 0) / m) > most:
                    return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Add the counts of the subtree at ``tree`` to the states that ``kept`` leads to."""
        todo = [(kept, tree)]
        while todo:
            kept, tree = todo.pop()
            for symbol, n in self.seen[tree].items():
                self.seen[kept][symbol] = self.seen[kept].get(symbol, 0) + n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[kept]:
                    todo.append((self.next[kept][symbol], child))
                else:
                    self.next[kept][symbol] = child

    def _merge_states(self) -> None:
        """Compare each fringe state with the states kept so far: merge it with the first alike, or keep it."""
        kept = [0]
        while True:
            known = set(kept)
            fringe = [(s, symbol, t) for s in kept for symbol, t in self.next[s].items() if t not in known]
            if not fringe:
                return
            source, symbol, state = max(fringe, key=lambda e: (sum(self.seen[e[2]].values()), -e[2]))
            for other in kept:
                if self._alike(other, state):
                    self.next[source][symbol] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)

    def score(self, token: str) -> float:
        """The mean log-likelihood of the symbols of a token's format."""
        return self._score(token.translate(_CLASSES))

    def _score(self, form: str) -> float:
        state: int | None = 0
        total = 0.0
        for symbol in form + _END:
            seen = self.seen[state] if state is not None else {}
            total += math.log((seen.get(symbol, 0) + 0.01) / (sum(seen.values()) + 1))
            state = self.next[state].get(symbol) if state is not None else None
        return total / (len(form) + 1)

    def finder(self):
        """A function that tells whether a token has the format of a credential."""
        score = lru_cache(maxsize=1 << 16)(self._score)
        return lambda token: score(token.translate(_CLASSES)) >= self.least


def labelled_secrets(documents: DataFrame, sample_rows: int, per_kind: int) -> list[str]:
    """At most ``per_kind`` credentials of each kind from about ``sample_rows`` documents, chosen by hash."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [m[2:] for text in batch.column("text").to_pylist() for m in rule_matches(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array([m[k] for m in found], pa.string()) for k in (0, 1)], ["kind", "secret"])

    found = sample.select("text").mapInArrow(secrets, "kind string, secret string").distinct()
    chosen = []
    for kind in RULES:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("secret"), "secret").limit(per_kind).collect()
        chosen += [row["secret"] for row in rows]
    return chosen


def _span_finder(documents: DataFrame, sample_rows: int, per_kind: int):
    """A function that lists the (kind, start, end) of each of some texts, with formats learned from ``documents``."""
    secrets = labelled_secrets(documents, sample_rows, per_kind)
    model = FormatModel(secrets) if secrets else None

    def spans_of(texts: list[str | None]) -> Iterator[list[tuple[str, int, int]]]:
        fits = model.finder() if model else None
        for text in texts:
            spans = [(kind, start, end) for start, end, kind, _ in rule_matches(text or "")]
            if fits:
                for match in _CANDIDATE.finditer(text or ""):
                    start, end = match.span()
                    if fits(match[0]) and all(end <= s or e <= start for _, s, e in spans):
                        spans.append((LEARNED, start, end))
            yield sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    return spans_of


def find_secrets(documents: DataFrame, sample_rows: int = 20_000, per_kind: int = 300) -> DataFrame:
    """Find secrets in all ``documents`` (doc_id, text), each text searched whole.

    Returns one row per document: doc_id and ``spans``, an array of (kind,
    start, end) in code points, end exclusive, by start and then kind.  The
    spans of the fixed rules always stay; tokens of a learned credential
    format that touch none of them are added as kind ``format``.  The formats
    are learned from a bounded sample; without any labelled credential, only
    the rules apply.  A null text has no spans, nor has an empty one.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spans_of = _span_finder(documents, sample_rows, per_kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for part in slices(batch, "text"):
                found = [
                    [{"kind": k, "start": a, "end": b} for k, a, b in spans]
                    for spans in spans_of(part.column("text").to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return documents.mapInArrow(search, f"doc_id bigint, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with ``mask`` for each span; spans that overlap share one."""
    pieces, at = [], 0
    for _, start, end in spans:
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_secrets(
    documents: DataFrame, mask: str = "[secret]", sample_rows: int = 20_000, per_kind: int = 300
) -> DataFrame:
    """``documents`` with every found span replaced by ``mask``, and ``n_chars`` counted again where it changes.

    Documents without secrets stay exactly as they are.  Rows are rewritten
    where they are read, without a join.
    """
    spans_of = _span_finder(documents, sample_rows, per_kind)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, columns = part.schema.names, part.columns
                texts = part.column("text").to_pylist()
                found = list(spans_of(texts))
                clean = [masked(text, spans, mask) if spans else text for text, spans in zip(texts, found)]
                columns[names.index("text")] = pa.array(clean, part.column("text").type)
                if "n_chars" in names:
                    old = part.column("n_chars")
                    sizes = [len(text) if spans else n for text, spans, n in zip(clean, found, old.to_pylist())]
                    columns[names.index("n_chars")] = pa.array(sizes, old.type)
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(redact, documents.schema)
