"""Ranked search against scoring every document; all texts are made up."""

import math
import random
import re

import pytest

from marketlens.llm import lexical

WORDS = [f"{a}{b}{c}" for a in "bdkl" for b in "aeiou" for c in ("n", "r", "é")]
SPLIT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in SPLIT.findall(text or "")]


def brute_force(docs, items, k):
    held = [(doc_id, words(text)) for doc_id, text in docs]
    n = sum(1 for _, terms in held if terms)
    total = sum(len(terms) for _, terms in held)
    found = {}
    for item_id, text in items:
        weights = {}
        for term in set(words(text)):
            df = sum(1 for _, terms in held if term in terms)
            weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        scores = []
        for doc_id, terms in held:
            m = 25 + (75 * len(terms) * n // total if total else 0)
            score = 0
            for term in words(text):
                tf = terms.count(term)
                score += weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            found[item_id, rank] = (doc_id, -score)
    return found


@pytest.mark.parametrize("leaf", [2, 16])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, leaf):
    monkeypatch.setattr(lexical, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 4)
    pick = random.Random(3)
    texts = [None, "", " .,; ", "Ban", "ban BAN-ban\x00ban", "é" * 9, "dan " * 5000]
    texts += [" ".join(pick.choices(WORDS, k=pick.randrange(1, 60))) for _ in range(300)]
    texts += [texts[20]] * 15  # copies, so that scores tie
    docs = [(k, text) for k, text in enumerate(texts)] + [(None, texts[21])]
    items = [(k, " ".join(pick.choices(WORDS, k=6))) for k in range(9)] + [(20, None), (21, "?"), (22, texts[20]), (23, "unseen")]
    documents = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id bigint, text string, terms int, score string")
    queries = spark.createDataFrame([(*row, 2) for row in items + items[:2]], "item_id bigint, text string, doc_id int")
    rows = lexical.ranked_documents(documents.repartition(3), queries).collect()
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    want = brute_force(docs, items, 10)
    doubled = {0, 1}  # these items stand in the table twice
    assert len(rows) == len(got)
    assert got == want and {item for item, _ in got} > doubled


def test_far_subtrees_are_not_read():
    import numpy as np

    # Two groups of documents with different terms; a query about one never opens the other.
    term = np.repeat([0, 1], 64)
    tree = lexical.BallTree(np.arange(129), term, np.full(128, 1000), 2)
    best = [[]]
    leaves = lexical.search_tree(tree, np.arange(128), np.array([[5], [0]]), best, 3)
    assert sorted(best[0], reverse=True) == [(5000, 0), (5000, -1), (5000, -2)]
    assert leaves <= 64 // lexical.LEAF_DOCUMENTS


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "ban")], "item_id bigint, text string")
    assert lexical.ranked_documents(documents, items).collect() == []
    assert lexical.ranked_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
