"""Exact log search in bounded memory; the vectors are made up."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import search


@pytest.mark.parametrize("held", [500_000, 40])
def test_a_task_holds_only_the_best_logs_of_each_query(monkeypatch, held):
    monkeypatch.setattr(search, "HELD_HITS", held)
    rng = np.random.default_rng(1)
    logs, queries = rng.integers(-2, 3, (3000, 4)).astype(float), rng.standard_normal((9, 4))
    logs[5] = 0
    ids = np.array([f"L{k:05d}" for k in range(3000)], dtype=object)
    batches = (pd.DataFrame({"log_id": ids[k : k + 100], "embedding": list(logs[k : k + 100])}) for k in range(0, 3000, 100))
    payload = SimpleNamespace(value=([f"q{k}" for k in range(9)], list(queries), [5] * 9))
    found = list(search._local_top_k(batches, payload))
    if held > 40:
        assert sum(map(len, found)) == 9 * 5
    assert max(map(len, found)) <= min(held + 5, 9 * 5)
    hits = pd.concat(found)
    lengths = np.linalg.norm(logs, axis=1)
    for k, query in enumerate(queries):
        exact = np.where(lengths > 0, logs @ query / np.where(lengths > 0, lengths, 1) / np.linalg.norm(query), -2)
        own = hits[hits["query_id"] == f"q{k}"].sort_values("score", ascending=False).head(5)
        assert np.allclose(own["score"], np.sort(exact)[::-1][:5])
