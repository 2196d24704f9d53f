"""Links by shingle overlap against comparing all pairs; all texts are made up."""

import random

import numpy as np
import pytest

from marketlens.llm import overlap

WORDS = [f"{a}{b}{c}" for a in "bdklmnrst" for b in "aeiou" for c in ("n", "r", "lo")]


def edited(pick, text, edits):
    words = text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


def corpus(pick):
    line = " ".join(pick.choices(WORDS, k=12))
    texts = [None, "", " \n", "one", "ONE", "two words", "two  Words", "É é", "é é", "ban " * 4000]
    for size in (11, 40, 120, 400):
        for _ in range(6):
            base = " ".join(pick.choices(WORDS, k=size))
            texts += [base, base.upper(), base + " end"] + [edited(pick, base, pick.randrange(1, 2 + size // 40)) for _ in range(8)]
    base = " ".join(pick.choices(WORDS, k=90))
    texts += [edited(pick, base, pick.randrange(1, 5)) for _ in range(150)]  # one large group of near copies
    texts += [" ".join(pick.choices(WORDS, k=30)) + " " + line for _ in range(60)]  # a line that many texts share
    pick.shuffle(texts)
    return texts


def shingles(text):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").replace("\n", " ").split(" ") if w]
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def all_pairs(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    one, other = sorted((find(a), find(b)))
                    group[other] = one
    return {k: (len(sets[k]), find(k)) for k in range(len(texts))}


@pytest.mark.parametrize("part, shared, percent", [(1 << 20, 32, 90), (1500, 2, 90), (1500, 2, 70)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part, shared, percent):
    monkeypatch.setattr(overlap, "PART_SHINGLES", part)  # small parts split the families
    monkeypatch.setattr(overlap, "SHARED_DOCUMENTS", shared)
    texts = corpus(random.Random(percent))
    rows = [(k, text, 1, "x") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[5:9], "doc_id bigint, text string, component_id int, family string").repartition(3)
    found = overlap.linked_documents(documents, percent=percent).collect()
    assert len(found) == len(rows) + 4
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(texts, percent)


def test_tree_compares_few_sets():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 1 << 63, 200, dtype=np.uint64)) for _ in range(300)]
    sets.append(np.unique(np.append(sets[7][:-3], np.uint64(5))))
    tree = overlap.SignatureTree(sets, 90)
    compared = []
    exact = tree._linked
    tree._linked = lambda a, b: compared.append(1) or exact(a, b)
    assert [sorted(pair) for pair in tree.links()] == [[7, 300]]
    assert len(compared) == 1


def test_empty_table(spark):
    assert overlap.linked_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
