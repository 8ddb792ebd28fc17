"""Operators on embedding vectors against plain numpy, on small tables that include odd rows."""

import numpy as np
import pytest

from eventide.llm import nearest, whitening

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, component string, whitened string, score string, rank string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b", "c", "d") for i, v in vectors], SCHEMA)


def odd_vectors(n=400, d=12, seed=1):
    noise = np.random.default_rng(seed).normal(size=(n, d)).astype("f4") * np.linspace(1, 3, d)
    good = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(noise)]
    odd = [None, [], [None] * d, [NAN] + [0.0] * (d - 1), [INF] * d, [-INF] * d, [1.0]]
    return [*good, good[5], (7000, [0.0] * d)], [(8000 + i, v) for i, v in enumerate(odd)]


def test_whitening_equals_plain_numpy(spark):
    good, odd = odd_vectors()
    got = whitening.whiten(table(spark, good + odd)).toPandas()
    x = np.floor(1024 * np.array([v for _, v in good])).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and set(got.n) == {n} and set(got.vec_id) == {i for i, _ in good}
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(good, x)}
    assert all(r.deviation == deviation[r.vec_id] for r in got.itertuples())
    assert got.identity_error.max() < 1e-10
    for k, part in got.groupby("component"):
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
        want = dict(zip((i for i, _ in good), (x - sums / n) @ directions[:, -k] / np.sqrt(values[-k])))
        mine, other = part.whitened.to_numpy(), part.vec_id.map(want).to_numpy()
        assert min(np.abs(mine - other).max(), np.abs(mine + other).max()) < 1e-9


def test_clustered_eigenvalues_are_refined():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(40) - basis.T @ basis) / 2
    values = np.sort(np.concatenate([np.full(5, 7.0), 7 + 1e-7 * np.arange(1, 6), 3 + 1e-12 * np.arange(10),
                                     rng.uniform(0, 10, 20)]))[::-1].astype(np.longdouble)
    a = (basis * values) @ basis.T
    found, x = whitening.principal((a + a.T) / 2)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-15
    assert np.abs(x.T @ a @ x - np.diag(found)).max() < 1e-14


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 1.0]) for i in range(3)]])
def test_whitening_without_variance(spark, vectors):
    got = whitening.whiten(table(spark, vectors)).collect()
    assert len(got) == 2 * sum(v is not None for _, v in vectors) and all(r.whitened is None for r in got)


def brute_force(rows, queries, k=10):
    """Nearest rows by distance and id; an id with several vectors counts once."""
    best = {}
    for q, a in queries:
        for i, b in rows:
            if i != q:
                apart = float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum()))
                best.setdefault(q, {})[i] = min(best.get(q, {}).get(i, INF), apart)
    return {(q, rank, i, s) for q, near in best.items()
            for rank, (s, i) in enumerate(sorted((s, i) for i, s in near.items())[:k], 1)}


def test_nearest_of_a_few_vectors_are_exact(spark):
    good, odd = odd_vectors(n=60)
    good = [*good[:-1], *[(100 + i, good[3][1]) for i in range(30)], (7, good[9][1])]
    rows = table(spark, good + odd + [(9000, [0.0] * 12), (None, good[0][1])])
    got = nearest.search(nearest.index(rows), rows).collect()
    want = brute_force(good, good)
    assert len(got) == len(want) == 10 * len({i for i, _ in good})
    near = {(q, rank): (i, s) for q, rank, i, s in want}
    assert all(near[r.query_id, r["rank"]] == (r.vec_id, pytest.approx(r.score, abs=1e-12)) for r in got)


def test_most_neighbours_are_found_among_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 64)
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", 1 << 10)  # lists of several blocks
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(40, 16)).repeat(100, 0) + 0.4 * rng.normal(size=(4000, 16))).astype("f4")
    x[:1300] = x[0] + 0.01 * rng.normal(size=(1300, 16))  # a third of all are near copies
    vectors = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    rows = table(spark, vectors)
    index = nearest.index(rows)
    assert len(index.centres.points) >= 32 and index.postings.select("vec_id").distinct().count() == 4000
    got = {(r.query_id, r.vec_id) for r in nearest.search(index, rows.where("vec_id % 40 = 0")).collect()}
    want = {(q, i) for q, _, i, _ in brute_force(vectors, vectors[::40])}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [0.0])], [(1, [1.0])]])
def test_nearest_without_candidates(spark, vectors):
    rows = table(spark, vectors)
    assert nearest.search(nearest.index(rows), rows).count() == 0
