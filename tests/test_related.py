"""Related posts against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from feedlens.operators import related as R


def check(rows, vectors: dict[str, np.ndarray], k: int) -> float:
    """Assert what must hold for every post; returns the share of neighbours as near as the true ones."""
    ids = sorted(vectors)
    units = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    cosines, at = units @ units.T, {p: i for i, p in enumerate(ids)}
    np.fill_diagonal(cosines, -2)
    found: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.post_id, r["rank"])):
        found.setdefault(r.post_id, []).append(r)
    n = min(k, len(ids) - 1)
    assert set(found) == set(ids)
    good = 0
    for post, mine in found.items():
        true = np.sort(cosines[at[post]])[-n]
        assert [r["rank"] for r in mine] == list(range(1, n + 1)) and len({r.related_id for r in mine} - {post}) == n
        assert all(abs(r.similarity - cosines[at[post], at[r.related_id]]) < 1e-5 for r in mine)
        assert all(a.similarity >= b.similarity for a, b in zip(mine, mine[1:]))
        good += sum(r.similarity >= true - 1e-5 for r in mine)
    return good / len(rows)


def test_related_posts_of_given_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/post_vectors.parquet")
    vectors = {r.post_id: np.array(r.embedding) for r in table.collect() if any(r.embedding)}
    assert check(R.related_posts(table).collect(), vectors, 5) >= 0.95


def test_related_posts_with_copies_few_posts_and_two_models(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 64)  # several blocks in a cell
    rng = np.random.default_rng(3)
    drawn = rng.normal(size=(500, 6)).astype(np.float32)
    drawn[100:300] = drawn[0]  # 201 copies of one vector
    drawn[300:303] *= 100  # length doesn't matter
    rows = [(f"a{i}", v.tolist(), "a") for i, v in enumerate(drawn)]
    few = [("b1", [1.0, 0.0], "b"), ("b2", [0.0, 2.0], "b"), ("b3", [1.0, 1.0], "b"), ("b4", [0.0, 0.0], "b")]
    table = spark.createDataFrame(rows + few + [("c1", [1.0], "c")], "post_id string, embedding array<float>, model string")
    found = R.related_posts(table).collect()
    assert check([r for r in found if r.post_id[0] == "a"], {p: np.array(v) for p, v, _ in rows}, 5) >= 0.95
    assert check([r for r in found if r.post_id[0] != "a"], {p: np.array(v) for p, v, _ in few[:3]}, 5) == 1
    assert R.related_posts(table.limit(0)).collect() == []
