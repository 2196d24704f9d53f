"""The conversation trie against a plain one in Python; all turns are made up."""

import hashlib
import random

from marketlens.llm import prefixes

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def plain_trie(turns, conversations=()):
    said = {conv_id: [] for conv_id in conversations}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv_id, rows in said.items():
        path = tuple((role, text) for _, _, role, text in sorted(rows))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, found = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        words = len(path[-1][1].encode().split()) if path else 0
        leaves[path] = sum(leaves[c] for c in below) if below else 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        found[min(members[path]), len(path)] = (
            parent, len(members[path]), len(below), leaves[path], saved[path], digest,
        )
    return found


def trie_rows(frame):
    rows = frame.collect()
    found = {
        (r["conv_id"], r["depth"]): (
            r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"],
        )
        for r in rows
    }
    assert len(found) == len(rows)
    return found


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "BLOCK_ROWS", 7)  # so that values are carried over many blocks
    pick = random.Random(5)
    turns = []
    for conv_id in range(60):
        for turn in range(pick.randrange(0, 9)):
            turns.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["yes", "no no", ""])))
    turns += [(70, None, None, None), (70, None, "user", "yes"), (70, 0, "user", "no no"), (71, 0, "user", "yes")]
    turns += [(72, k, "user", "go  on\tnow") for k in range(40)] + [(73, 1, "user", "yes")] * 3 + [(None, 0, "user", "lost")]
    table = spark.createDataFrame([(*row, "x", 1) for row in turns], COLUMNS).repartition(4)
    ids = [*range(60), 99]
    frame = prefixes.conversation_trie(table, spark.createDataFrame([(k,) for k in ids], "conv_id bigint"))
    assert trie_rows(frame) == plain_trie(turns, ids)


def test_without_turns(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert prefixes.conversation_trie(empty).collect() == []
    alone = prefixes.conversation_trie(empty, spark.createDataFrame([(4,), (2,), (None,)], "conv_id bigint"))
    assert trie_rows(alone) == plain_trie([], [4, 2])
