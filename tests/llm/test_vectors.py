"""The vector operators against brute-force versions, on small made-up vectors that include odd ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import hard_negatives, neighbours, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, vector int, score long"


def made_up_vectors(n: int = 700, size: int = 12) -> list[tuple]:
    """Made-up vectors around a few centres: some equal, one row twice, and null, short, zero and infinite ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((9, size))
    rows = [(i, (centres[i % 9] + 0.4 * rng.standard_normal(size)).astype(np.float32).tolist(), i % 4) for i in range(n)]
    rows += [(n + i, rows[20][1], 1) for i in range(60)]
    rows += [rows[40], rows[41], (n + 100, None, 1), (n + 110, [None] * size, 2), (n + 120, [float("nan")] * size, 2), (n + 130, [float("inf")] + [0.0] * (size - 1), 1)]
    rows += [(n + 140, [], 1), (n + 150, [1.0], 1), (n + 160, [0.0] * size, 3), (n + 170, rows[7][1], None)]
    return [(i, v, label, "x", 1, 2) for i, v, label in rows]


def finite(rows: list[tuple], size: int = 12) -> list[tuple]:
    return [r for r in rows if r[1] is not None and len(r[1]) == size and all(v is not None and np.isfinite(v) for v in r[1])]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(5)


def test_components_are_those_of_the_matrix():
    rng = np.random.default_rng(1)
    for values in ([3.0], [1.0, 2.0, 3.0], [5.0, 5.0, 5.0, 1.0, 1.0], [4.0, 0.0, 0.0], [0.0, 0.0], rng.gamma(4, 9, 40).tolist()):
        turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        a = turn @ np.diag(values) @ turn.T
        found, basis = whitening.components((a + a.T) / 2)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-11)
        assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
        assert np.allclose(basis @ np.diag(found) @ basis.T, a, atol=1e-11)


def test_whitened_vectors_are_those_of_a_full_decomposition(vectors):
    rows = finite(made_up_vectors())
    x = np.floor(64 * np.array([r[1] for r in rows], dtype=float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    values, basis = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    white = (x - sums / n) @ basis[:, ::-1] / np.sqrt(values[::-1])
    found = whitening.whiten(vectors).collect()
    assert sorted(r.vec_id for r in found) == sorted(r[0] for r in rows)
    expected = {r[0]: (((n * own - sums) ** 2).sum(), np.abs(w)) for r, own, w in zip(rows, x, white, strict=True)}
    for r in found:
        deviation, own = expected[r.vec_id]
        assert int(r.deviation) == deviation and np.allclose(np.abs(r.whitened), own, atol=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert np.allclose(found[0].explained, values[::-1] / values.sum())


def test_components_without_variance_are_left_out(spark):
    rows = [(1, [1.0, 2.0, 0.0]), (2, [3.0, 2.0, 0.0]), (None, [3.0, 2.0, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, abs(round(r.whitened[0], 9)), len(r.whitened), r.n) for r in found} == {(1, 1.0, 1, 2), (2, 1.0, 1, 2), (None, 1.0, 1, 2)}
    assert not any(r.whitened for r in whitening.whiten(spark.createDataFrame(rows[:1], "vec_id long, embedding array<double>")).collect())


@pytest.mark.parametrize("block", [2048, 90])
def test_hard_negatives_are_those_of_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ASKED_ROWS", block // 10)
    rows = {r[0]: r for r in finite(made_up_vectors()) if r[2] is not None}
    ids = np.array(sorted(rows))
    x = np.floor(256 * np.array([rows[i][1] for i in ids], dtype=float))
    labels = np.array([rows[i][2] for i in ids])
    expected = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = (x @ x[i]).astype(int)
        order = np.lexsort((ids, -scores))
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:5]:
            other = order[labels[order] != labels[i]]
            within = other[(80 * scores[p] <= 100 * scores[other]) & (scores[other] <= scores[p])][:5]
            expected |= {(ids[i], ids[p], k, ids[o], scores[p], scores[o]) for k, o in enumerate(within, start=1)}
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_threshold_search_stops_early_and_handles_large_entries():
    rng = np.random.default_rng(5)
    values = np.abs(rng.standard_cauchy((3000, 3)) * 50).astype(np.int64)
    for kind in (float, object):
        lists = hard_negatives.SortedLists(values.astype(kind))
        for anchor in (np.array([3, 1, 0]), np.array([0, -2, 5]), np.array([0, 0, 0])):
            scores = values @ anchor
            (rows, found), = lists.best(anchor.astype(kind), np.ones(3000, dtype=bool), [(-(2**62), 2**62)], 4)
            assert rows.tolist() == np.argsort(-scores, kind="stable")[:4].tolist() and found.tolist() == scores[rows].tolist()


@pytest.mark.parametrize("part", [4096, 60])
def test_neighbours_are_mostly_those_of_all_pairs(vectors, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART_ROWS", part)
    monkeypatch.setattr(neighbours, "ASKED_ROWS", part // 6)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    rows = {r[0]: r for r in finite(made_up_vectors()) if any(r[1])}
    ids = np.array(sorted(rows))
    x = np.array([rows[i][1] for i in ids], dtype=float)
    found: dict[int, list] = {}
    for r in neighbours.search(vectors, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(ids[ids % 20 == 0].tolist())
    right = 0
    for query, near in found.items():
        i = np.searchsorted(ids, query)
        scores = (x * x[i]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        assert [r.rank for r in near] == list(range(1, 8)) and query not in {r.vec_id for r in near}
        assert np.allclose([r.score for r in near], scores[np.searchsorted(ids, [r.vec_id for r in near])], rtol=1e-12)
        assert [(-r.score, r.vec_id) for r in near] == sorted((-r.score, r.vec_id) for r in near)
        right += len({r.vec_id for r in near} & set(ids[order[order != i][:7]].tolist()))
    assert right >= 0.95 * 7 * len(found)


def test_the_stopping_test_uses_the_chi_square_distribution():
    draws = (np.random.default_rng(2).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    assert abs((draws <= neighbours.chi_square_quantile(0.95, 8)).mean() - 0.95) < 0.003


def test_tables_without_usable_vectors_give_no_row(spark, vectors):
    for rows in (vectors.where("false"), vectors.where("vec_id in (800, 810)")):
        assert whitening.whiten(rows).isEmpty()
        assert hard_negatives.mine(rows, F.lit(True)).isEmpty()
        assert neighbours.search(rows, F.lit(True)).isEmpty()
    assert hard_negatives.mine(vectors, F.lit(False)).isEmpty() and neighbours.search(vectors, F.lit(False)).isEmpty()
    assert neighbours.search(vectors.where("vec_id = 3"), F.lit(True)).isEmpty()
