"""Embedding groups against all pairs computed directly."""

import math

import numpy as np

from stockflow.llm.neighbours import embedding_groups, near_vectors
from tests.llm.test_fingerprints import plain_groups


def check(rows, got):
    """``rows``: vec_id, embedding, label. Cosines this close to the threshold could go either way: none may occur."""
    by_label = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            by_label.setdefault((label, len(vector)), []).append((vec_id, np.array(vector, float)))
    links, pairs = {r[0]: 0 for r in rows}, []
    for held in by_label.values():
        ids = np.array([i for i, _ in held])
        unit = np.stack([v / np.linalg.norm(v) for _, v in held])
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, 0)
        assert not (np.abs(cosine - 0.98) < 1e-12).any()
        for a, b in zip(*np.nonzero(cosine >= 0.98)):
            links[ids[a]] += 1
            pairs.append((ids[a], ids[b]))
    groups = plain_groups(links, pairs)
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (n, groups[i], groups[i] == i) for i, n in links.items()}
    return len(pairs)


def test_whole_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    check([tuple(r) for r in rows], embedding_groups(spark, f"{data_dir}/sf0.1").collect())


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("stockflow.llm.neighbours.TILE", 5)
    rng = np.random.default_rng(2)
    base = rng.standard_normal(16)
    near = [(i, (base + 0.05 * rng.standard_normal(16)).tolist(), 1) for i in range(100, 140)]
    copies = [(i, base.tolist(), 1) for i in range(200, 230)]
    odd = [(1, None, 1), (2, [], 1), (3, [0.0] * 16, 1), (4, [math.nan] * 16, 1), (5, [None] + [1.0] * 15, 1), (6, [math.inf] * 16, 1),
           (7, base.tolist(), None), (8, base.tolist(), 2), (9, base.tolist() + [1.0], 1), (10, (2 * base).tolist(), 1), (11, (-base).tolist(), 1)]
    rows = near + copies + odd
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, n_links string")
    seen = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert check(seen, near_vectors(vectors).collect())
    assert near_vectors(vectors.limit(0)).count() == 0
