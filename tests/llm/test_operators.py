"""Training-data operators against brute force, on small rows built here; all texts and secrets are made up."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm import (
    archive, credentials, decontamination, extraction, neighbours, packing, passages, quality, sharding, simhash,
)
from marketlens.llm.components import connected_components
from marketlens.llm.words import Words

WORDS = [f"{a}{b}{c}" for a in "bdklmnrst" for b in "aeiou" for c in ("n", "r", "lo", "ti", "sa")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD_TEXTS = [None, "", "  \n\t ", "one", "two words", "For " * 3000, prose(1, 20_000), "é—😀 " * 50]


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD_TEXTS + [prose(k, 120) for k in range(2, 30)]
    texts += [texts[10]] * 5 + [texts[11] + " extra"]
    rows = [(k, text, "en", k) for k, text in enumerate(texts)]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, spans bigint")


def texts_of(documents):
    return {row["doc_id"]: row["text"] for row in documents.collect()}


def test_shards_are_stable_and_gapless(documents):
    rows = sharding.shard_documents(documents, 8).collect()
    assert len(rows) == documents.count()
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    assert {r["size"] for r in rows if r["doc_id"] < 2} == {1}


def test_components_match_union_find(spark):
    pick = random.Random(4)
    edges = [(pick.randrange(400), pick.randrange(400)) for _ in range(260)] + [(k, k + 1) for k in range(1000, 1060)]
    label = {n: n for edge in edges for n in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: label[n] for n in linked}


def test_simhash_matches_its_definition_and_links(documents):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    prints = {}
    for doc_id, text in texts_of(documents).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id]["fingerprint"] == format(prints[doc_id], "016x")
    group = {k: k for k in prints}
    for _ in range(4):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r["component_id"] for k, r in found.items()} == group


def test_packing_round_trip(documents):
    rows = packing.pack_documents(documents, capacity=128).collect()
    with open(packing.default_ranks(), "rb") as file:
        encoding = packing._encoding(file.read())
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc_id, text in texts_of(documents).items():
        pieces = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert sum(p["length"] for p in pieces) == len(encoding.encode(text or "", allowed_special="all")) + 1
        assert all(p["length"] == 128 for p in pieces[1:])
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 128
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 128 + 1


def test_secrets_are_found_and_masked(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [None, "", f'x token = "{key}" y', "password: short", "AKIA" + "Z9" * 8, "token=secret: " + "a1" * 10, "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.find_secrets(docs).collect()}
    assert found[0] == found[1] == found[3] == found[6] == []
    assert found[2] == [("assign", 2, 11 + 40), ("hex", 11, 51)]
    assert found[4] == [("access", 0, 20)]
    assert ("hex", 14, 34) in found[5]
    masked = {r["doc_id"]: r["text"] for r in credentials.redact_secrets(docs).collect()}
    assert masked[2] == 'x [secret]" y' and masked[6] == "plain words" and masked[0] is None


def test_format_model_accepts_held_out_keys():
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(400)]
    fits = credentials.FormatModel(keys[:300]).finder()
    assert sum(map(fits, keys[300:])) >= 95
    assert not any(map(fits, ["internationalisation", "https://www.example.com/", "ABCDEFGHIJKLMNOPQRST"]))


def test_short_secrets_of_a_learned_format(spark):
    # Made-up passwords of twelve characters; the last one has no keyword that a rule knows.
    pick = random.Random(3)
    keys = ["".join(pick.choice(kind) for kind in ["GHKLMN", "ghklmn", "0123456789"] * 4) for _ in range(201)]
    texts = [f"password: {key}" for key in keys[:200]] + [f"documentation of international pwd: {keys[200]} here"]
    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    spans = found.where("doc_id = 200").first()["spans"]
    assert [texts[200][s["start"] : s["end"]] for s in spans] == [keys[200]]


def test_contamination_of_reordered_items(spark):
    item = prose(50, 40).split()
    docs = [prose(51, 90) + " " + " ".join(item) + " " + prose(52, 30), " ".join(item[20:] + ["gap"] + item[:20]), prose(53, 200),
            " ".join(item[:12]), None, ""]
    got = decontamination.benchmark_matches(
        spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "tiny one")], "item_id bigint, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"], r["tiles"]) for r in got} == {(0, 7, 1), (1, 7, 2)}


def test_shared_passages(spark):
    shared = prose(60, 70)
    docs = [prose(k, 100) + f" {shared} " + prose(k + 100, 80) for k in range(61, 66)]
    docs += [prose(70, 300), prose(71, 100) + " " + " ".join(shared.split()[:30]), None, "", "For " * 5000]
    rows = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["first_id"]) for r in rows} == {(k, 0) for k in range(1, 5)}
    assert all(r["start"] <= 100 and r["end"] >= 170 for r in rows)


def test_shared_passages_behind_frequent_phrases(spark):
    shared = prose(80, 50).split()
    # Each early document has one piece of the passage, too short to count, and so some of its signatures.
    docs = [prose(200 + k, 60) + " " + " ".join(shared[k : k + 12]) + " " + prose(300 + k, 60) for k in range(0, 39, 3)]
    docs += [prose(k, 90) + " " + " ".join(shared) + " " + prose(k + 1, 70) for k in (400, 402, 404)]
    rows = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["first_id"]) for r in rows} == {(14, 13), (15, 13)}


def edited_passages() -> list[str]:
    """Texts made up for the tests: edited passages behind common lines and phrases, near copies, and unrelated texts."""
    shared = prose(500, 70).split()
    line = shared[20:48]
    docs = [prose(600 + k, 60) + " " + " ".join(line) + " " + prose(700 + k, 60) for k in range(5)]
    docs += [prose(800 + k, 60) + " " + " ".join(shared[k : k + 12]) + " " + prose(900 + k, 60) for k in range(0, 57, 3)]
    for k in (14, 17, 52, 55):
        docs.append(prose(1000 + k, 90) + " " + " ".join(shared[:k] + [f"edited{k}"] + shared[k + 1 :]) + " " + prose(1100 + k, 70))
    other = prose(501, 120).split()
    docs += [" ".join(other[:k] + [f"changed{k}"] + other[k + 1 :]) for k in range(10, 110, 20)]
    # Two of these hold different parts of a text, so that only a third one links them.
    long = prose(502, 160)
    return docs + [" ".join(long.split()[:75]), " ".join(long.split()[85:]), long, long.upper(), None, "", " ".join(line)]


@pytest.mark.parametrize("few_holders", [50, 2])
def test_every_link_between_documents_is_found(spark, monkeypatch, few_holders):
    monkeypatch.setattr(passages, "FEW_HOLDERS", few_holders)
    docs = edited_passages()
    component = list(range(len(docs)))
    hashed = [hashed_words((text or "").lower()) for text in docs]
    linked = set()
    for a, b in itertools.combinations(range(len(docs)), 2):
        if passages.shared_passages(hashed[b], hashed[a], 50, 0.8):
            linked |= {a, b}
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    rows = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r[end], r["component_id"]) for r in rows for end in ("doc_id", "first_id")} == {(k, component[k]) for k in linked}
    assert all(passages.shared_passages(hashed[r["doc_id"]], hashed[r["first_id"]], 50, 0.8) for r in rows)
    assert len({component[k] for k in linked}) == 3


def test_holders_of_a_common_run_are_not_all_compared(spark, monkeypatch):
    sizes = []

    def counted(documents, pairs, *rest):
        sizes.append(pairs.count())
        return compared(documents, pairs, *rest)

    compared = passages.compared
    monkeypatch.setattr(passages, "compared", counted)
    # Made up for the test: one word over and over, first too few times for a passage and then often enough.
    docs = [prose(2000 + k, 60) + " for" * (30 + k % 15) + " " + prose(2100 + k, 60) for k in range(40)]
    docs += [prose(2200 + k, 60) + " for" * 60 + " " + prose(2300 + k, 60) for k in range(40)]
    rows = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()
    assert {(r[end], r["component_id"]) for r in rows for end in ("doc_id", "first_id")} == {(k, 40) for k in range(40, 80)}
    assert sum(sizes) < 600


def test_passages_of_mostly_other_shingles_are_ruled_out():
    known = np.arange(1000, 1050)
    assert passages._may_share(np.concatenate([np.arange(30), known[:41], np.arange(30, 35)]), known, 0.8, 46)
    assert not passages._may_share(np.concatenate([np.arange(30), known[:30], np.arange(30, 60)]), known, 0.8, 46)
    # One known shingle that stands many times counts once.
    assert not passages._may_share(np.concatenate([np.arange(30), np.full(45, 1000), np.arange(30, 60)]), known, 0.8, 46)
    assert passages._may_share(np.concatenate([np.arange(30), np.full(46, 1000), np.arange(30, 60)]), known, 0.8, 46)


def test_similar_passages_have_a_run_of_equal_words():
    assert passages.equal_words(50, 0.8) == 25
    assert passages.equal_words(50, 1.0) == 50


def hashed_words(text: str) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(word) for word in text.split()], dtype=np.uint32)


def test_every_passage_of_a_pair_is_found():
    one, two = prose(90, 70), prose(91, 80)
    # A long run of one word, of which the other text holds only a few, comes before the passage.
    rows = passages.shared_passages(
        hashed_words("for " * 400 + prose(92, 30) + " " + one), hashed_words("for " * 8 + prose(93, 90) + " " + one), 50, 0.8
    )
    assert [row[:4] for row in rows] == [(430, 500, 98, 168)]
    # Two edited passages are neighbours in one text and far apart in the other.
    edited = [" ".join(words[:36] + ["edited"] + words[37:]) for words in (one.split(), two.split())]
    rows = passages.shared_passages(
        hashed_words(f"{one} {two}"), hashed_words(edited[0] + " " + prose(94, 300) + " " + edited[1]), 50, 0.8
    )
    assert sorted(row[:4] for row in rows) == [(0, 70, 0, 70), (70, 150, 370, 450)]


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 16))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, rows[0][1]), (1000, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(docs, docs["vec_id"] % 100 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == set(range(0, 900, 100)) and got[0][1] == (903, 0.0)
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        near = set(np.argsort(distance)[:11]) - {query}
        hits += len(near & {i if i < 900 else 0 for i, _ in found.values()})
    assert hits >= 0.9 * 10 * len(got)


PAGE = """<html><head><title>t</title><script>var x = "<p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>Title {k}</h1><p>First &amp; <b>bold {k}<br>line<p>Second {k}
<div class="comments"><p>Nice read {k}</p></div>{close}<aside>More</aside><div>Same on all pages</div><footer>End</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "section"])
def test_main_text(spark, tag):
    pages = [(k, f"https://example.org/{k}", PAGE.format(k=k, open=f"<{tag}>", close=f"</{tag}>")) for k in range(6)]
    pages += [(6, None, None), (7, "", "no tags &lt;here"), (8, "https://example.org/x", "")]
    got = {r["page_id"]: r["text"] for r in extraction.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "Title 3\n\nFirst & bold 3 line\n\nSecond 3"
    assert got[6] == got[8] == "" and got[7] == "no tags <here"


def test_deeply_nested_page():
    deep = "<div>" * 3000 + "<p>Deep one<p>Deep two<nav>Menu</nav>" + "</div>" * 3000
    page = f"<div><article><p>Start</p>{deep}<p>End</p></article></div><p>Other</p>"
    sample = extraction.Sample(page)
    assert [text for _, text in extraction.blocks(sample.root)] == ["Start", "Deep one", "Deep two", "End", "Other"]
    assert len(extraction.align(extraction.parse(page), sample.root)) == len(sample.nodes)


@pytest.mark.parametrize("form", [
    "<div><h1>Title {k}</h1><div><p>Lead {k}</p></div><div><p>{body}</p></div></div>",
    "<article><h1>Title {k}</h1><p>Lead {k}</p></article><div><article><p>{body}</p></article></div>",
])
def test_whole_text_beside_its_largest_part(spark, form):
    body = [prose(k, 80) for k in range(6)]
    pages = [(k, f"https://example.org/{k}", f"<nav>Menu</nav><div>{form.format(k=k, body=body[k])}</div><div>Same</div>") for k in range(6)]
    got = extraction.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Title {k}\n\nLead {k}\n\n{body[k]}" for k in range(6)}


def test_archive_round_trip(spark):
    long = "<p>\r\n\r\n" + "é" * 900
    pages = [(1, "http://b.org/x", long), (2, "http://a.org/", long), (3, None, None), (4, "http://b.org/x", "short"),
             (5, "http://b.org/a b", "short"), (6, "http://a.org/", long)]
    rows = archive.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert [(r["url_key"], r["page_id"]) for r in rows] == sorted((r["url_key"], r["page_id"]) for r in rows)
    for r in rows:
        payload = (dict((p[0], p[2]) for p in pages)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {r["page_id"]: r["refers_to"] for r in rows if r["record_type"] == "revisit"} == {1: 6, 2: 6}


def test_merge_of_runs():
    pick = random.Random(1)
    runs = [sorted((str(pick.randrange(50)), "", pick.randrange(99)) for _ in range(pick.randrange(9))) for _ in range(7)]
    merged = list(archive.merge_runs(sorted(run, key=archive._order) for run in runs))
    assert merged == sorted((e for run in runs for e in run), key=archive._order)


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality.score_quality(docs, labels.where("doc_id % 4 <> 0"))
    kept = quality.good(scores).select("doc_id", "junk")
    rows = kept.join(labels.where("doc_id % 4 = 0"), "doc_id", "right").selectExpr("quality", "toxic", "junk is not null as kept").collect()
    clean = [r["kept"] for r in rows if r["quality"] == 1 and r["toxic"] == 0]
    bad = [r["kept"] for r in rows if r["quality"] == 0 or r["toxic"] == 1]
    assert sum(clean) >= 0.98 * len(clean) and sum(bad) <= 0.08 * len(bad)


def test_repetition_shows_at_any_length():
    texts = [" ".join([prose(5, 50)] * n) for n in (3, 38, 42, 400)] + [prose(6, 5000), "two words", ""]
    words = Words(pa.array(texts))
    share = quality.signs(words, words.hashes())[:, list(quality.SIGNS).index("repeated_phrase")]
    assert min(share[:4]) > 0.6 and max(share[4:]) < 0.01


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    for result in (
        sharding.shard_documents(docs, 8), packing.pack_documents(docs), simhash.near_duplicates(docs),
        credentials.find_secrets(docs), decontamination.benchmark_matches(docs, items), passages.repeated_passages(docs),
        quality.score_quality(docs, labels), extraction.extract_text(pages), archive.archive_pages(pages),
        neighbours.nearest_neighbours(vectors, vectors["vec_id"] > 0),
    ):
        assert result.count() == 0
