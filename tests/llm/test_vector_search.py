import math

import numpy as np
import pytest

from lotwatch.llm.exact_search import embedding_matches, top_inner_products
from lotwatch.llm.neighbour_search import build_index, chi_square_cdf, embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, width string, cost int"


def usable(rows, zero=True):
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v)):
            yield i, [float(np.float32(x)) for x in v]


def brute_products(queries, rows, k):
    out = {}
    for q, a in usable(queries):
        a = [math.floor(64 * x) for x in a]
        scored = [(-sum(x * math.floor(64 * y) for x, y in zip(a, b, strict=True)), i) for i, b in usable(rows) if i != q and len(a) == len(b)]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return {q: v for q, v in out.items() if v}


def lists(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def odd_rows():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(1500)]
    rows += [(2000 + i, [0.5] * 8) for i in range(30)]
    rows += [(3000, None), (3001, []), (3002, [None] * 8), (3003, [math.nan] * 8), (3004, [math.inf] + [0.0] * 7), (3005, [0.0] * 8)]
    return [*rows, (None, [1.0] * 8), (4000, [1.0, 2.0]), (4001, [2.0, -1.0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


def test_products_match_brute_force(spark, odd_rows):
    queries = [r for r in odd_rows if r[0] is None or r[0] % 50 == 0]
    got = lists(top_inner_products(frame(spark, queries), frame(spark, odd_rows), 20).collect())
    assert got == brute_products(queries, odd_rows, 20)


def test_products_beyond_doubles_are_exact(spark):
    rows = [(i, [1e6 * (i + 1), 4.0e6 + i * 8]) for i in range(6)] + [(9, [1e30, 1e30])]
    got = lists(top_inner_products(frame(spark, rows), frame(spark, rows[:6]), 3).collect())
    want = brute_products(rows, rows[:6], 3)
    del want[9], got[9]
    assert got == want


def test_neighbours_reach_their_recall_with_exact_distances(spark, odd_rows):
    queries = [r for r in odd_rows if r[0] is None or r[0] % 20 == 0]
    got = lists(nearest_neighbours(frame(spark, queries), build_index(frame(spark, odd_rows)), 10).collect())
    hits = total = 0
    for q, a in usable(queries, zero=False):
        away = {i: math.dist(a, b) for i, b in usable(odd_rows, zero=False) if i != q and len(a) == len(b)}
        want = sorted((d, i) for i, d in away.items())[:10]
        assert len(got[q]) == len(want)
        assert all(abs(away[i] - d) < 1e-12 for i, d in got[q])
        hits += len({i for i, _ in got[q]} & {i for _, i in want})
        total += len(want)
    assert hits / total >= 0.9


def test_empty_tables(spark):
    none, one = frame(spark, []), frame(spark, [(1, [1.0])])
    assert top_inner_products(none, one).count() == top_inner_products(one, none).count() == 0
    assert nearest_neighbours(none, build_index(one)).count() == nearest_neighbours(one, build_index(none)).count() == 0


def test_chi_square_distribution():
    assert np.allclose(chi_square_cdf(np.array([0.0, 7.344, 15.507, 1e9])), [0, 0.5, 0.95, 1], atol=1e-3)


def test_stored_embeddings(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()]
    assert lists(embedding_matches(spark, f"{data_root}/sf0.01").collect()) == brute_products([r for r in rows if r[0] % 20 == 0], rows, 20)
    got = lists(embedding_neighbours(spark, f"{data_root}/sf0.01").collect())
    assert sorted(got) == sorted(i for i, _ in usable(rows, False) if i % 100 == 0)
