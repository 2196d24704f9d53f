"""Word search against scoring every log; the logs and queries are made up."""

import math
import random
import re

from marketlens.operators import text_search
from marketlens.plans import search
from marketlens.plans.sql import reference_sql
from tests.compare import duckdb_frame

COMMON = ["the", "market", "is", "up"]
RARE = [f"coin{k}" for k in range(300)]


def made_up_logs(pick):
    texts = [" ".join(pick.choices(COMMON, k=pick.randrange(2, 12)) + pick.choices(RARE, k=pick.randrange(0, 4))) for _ in range(800)]
    texts += [None, "", " -- ", "Ärger, ÄRGER! ärger", "Market-Up"]
    return [(f"L{k:04d}", text) for k, text in enumerate(texts)]


def brute_force(logs, query, k):
    held = {log_id: re.findall(r"\w+", (text or "").lower()) for log_id, text in logs}
    held = {log_id: terms for log_id, terms in held.items() if terms}
    mean = sum(map(len, held.values())) / len(held)
    scores = {}
    for word in set(re.findall(r"\w+", query.lower())):
        n = sum(word in terms for terms in held.values())
        for log_id, terms in held.items():
            if f := terms.count(word):
                weight = math.log(1 + (len(held) - n + 0.5) / (n + 0.5))
                scores[log_id] = scores.get(log_id, 0) + weight * 2.2 * f / (f + 0.3 + 0.9 * len(terms) / mean)
    return sorted(((-round(s, 9), log_id) for log_id, s in scores.items()))[:k]


def test_best_logs_equal_those_of_scoring_all(spark):
    pick = random.Random(4)
    logs = made_up_logs(pick)
    asked = [(f"q{k}", " ".join(pick.choices(RARE, k=2) + pick.choices(COMMON, k=2)), pick.choice([None, 1, 3, 20])) for k in range(25)]
    asked += [("one", "MARKET market", 7), ("accent", "ärger", 5), ("none", "?!", 5), ("zero", "market", 0), ("unseen", "zzz", 5), ("many", "up coin1", 5000)]
    table = spark.createDataFrame(logs + logs[:9], "log_id string, content string")
    queries = spark.createDataFrame(asked, "query_id string, query_text string, top_k int")
    found = {}
    for r in text_search.search_log_text(table, queries).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (-round(r["score"], 9), r["log_id"])
        assert r["content"] == dict(logs)[r["log_id"]]
    for query_id, text, k in asked:
        rows = found.get(query_id, {})
        want = brute_force(logs, text, 5 if k is None else k)
        assert [score for score, _ in want] == [rows[n][0] for n in sorted(rows)]
        assert sorted(want) == sorted(rows.values())


def test_frequent_words_bring_few_logs_into_play(spark):
    logs = made_up_logs(random.Random(6))
    index = text_search.word_index(spark.createDataFrame(logs, "log_id string, content string")).cache()
    wanted = spark.createDataFrame([("q", 1, word) for word in ("the", "market", "is", "coin5")], "query_id string, k int, word string")
    assert 0 < text_search.candidate_logs(index, wanted).count() < index.select("log_id").distinct().count() / 10


def test_job_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = search.search_log_text(spark, folder).toPandas()
        want = duckdb_frame(folder, reference_sql("search_log_text"))
        assert len(got) == len(want) > 0
        both = got.merge(want, on=["query_id", "rank"])
        assert len(both) == len(got)
        assert (abs(both["score_x"] - both["score_y"]) < 1e-9).all()
        # Logs whose scores differ only by rounding may swap places.
        key = ["query_id", "log_id"]
        apart = got.merge(want, on=key, how="outer", indicator=True).query("_merge != 'both'")
        assert apart.empty or set(apart["query_id"]) <= set(both[both.duplicated(["query_id", "score_x"], keep=False)]["query_id"])
