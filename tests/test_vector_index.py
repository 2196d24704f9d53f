"""The lasting vector index against exact search; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import vector_index
from marketlens.session import ship_python_package


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(5)
    themes = pick.normal(size=(40, 16))
    return themes[pick.integers(0, 40, 3000)] + 0.4 * pick.normal(size=(3000, 16))


def logs_of(spark, vectors, ids):
    rows = [(f"L{k:05d}", "x", [float(x) for x in vectors[k]]) for k in ids]
    return spark.createDataFrame(rows, "log_id string, content string, embedding array<float>")


def test_recall_after_several_additions(spark, vectors, tmp_path, monkeypatch):
    ship_python_package(spark)
    monkeypatch.setattr(vector_index, "CELL_LOGS", 100)
    path = str(tmp_path / "index")
    asked = [(f"q{k}", [float(x) for x in vectors[k * 31]], 10 if k % 5 else 400) for k in range(40)]
    queries = spark.createDataFrame(asked, "query_id string, vector array<double>, k int").withColumn("vector", vector_index.unit(F.col("vector")))
    length = np.linalg.norm(vectors, axis=1)
    for end in (1000, 1800, 3000):
        vector_index.add_logs(logs_of(spark, vectors, range(end)), path)  # those of earlier rounds come again
        entries = vector_index.read_entries(spark, path)
        assert entries.count() == entries.select("log_id").distinct().count() == end
        assert entries.groupBy("cell").count().agg(F.max("count")).first()[0] <= 100
        found = {}
        for r in vector_index.search(queries, path).collect():
            found.setdefault(r["query_id"], {})[r["log_id"]] = r["score"]
        recall = []
        for query_id, vector, k in asked:
            scores = vectors[:end] @ vector / length[:end] / np.linalg.norm(vector)
            best = {f"L{at:05d}" for at in np.argsort(-scores)[:k]}
            assert len(found[query_id]) == min(k, end)
            recall.append(len(best & found[query_id].keys()) / k)
            assert all(abs(score - scores[int(log_id[1:])]) < 1e-6 for log_id, score in found[query_id].items())
        assert sum(recall) / len(recall) >= 0.9


def test_equal_and_unusable_vectors(spark, tmp_path, monkeypatch):
    ship_python_package(spark)
    monkeypatch.setattr(vector_index, "CELL_LOGS", 10)
    path = str(tmp_path / "index")
    rows = [(f"L{k}", None, [1.0, 2.0]) for k in range(30)] + [("zero", "", [0.0, 0.0]), ("null", "", None), ("part", "", [1.0, None]), ("nan", "", [float("nan"), 1.0])]
    vector_index.add_logs(spark.createDataFrame(rows, "log_id string, content string, embedding array<float>"), path)
    queries = spark.createDataFrame([("q", [1.0, 0.0], 50)], "query_id string, vector array<double>, k int")
    found = vector_index.search(queries, path).collect()
    assert sorted(r["log_id"] for r in found) == sorted(f"L{k}" for k in range(30))


def test_job_finds_as_many_logs_as_asked_for(spark, sf0001, tmp_path):
    import os

    from marketlens.plans import search

    for name in os.listdir(sf0001):
        if not name.startswith("log_queries"):
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    given = spark.read.parquet(f"{sf0001}/log_queries.parquet").withColumn("top_k", F.lit(50))
    given.write.parquet(str(tmp_path / "log_queries.parquet"))
    exact, approximate = (
        {(r["query_id"], r["rank"]): r for r in job(spark, str(tmp_path)).collect()} for job in (search.search_logs, search.search_logs_approx)
    )
    assert exact.keys() == approximate.keys() and len(exact) > 50
    for query_id in {query_id for query_id, _ in exact}:
        assert approximate[query_id, 1]["content"] == exact[query_id, 1]["content"]
