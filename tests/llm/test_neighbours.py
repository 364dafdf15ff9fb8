"""Nearest neighbours against a comparison with every vector."""

import numpy as np

from tallyflow.llm.neighbours import nearest


def brute(rows, queries, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in good:
        if q in queries:
            out[q] = sorted((float(np.sqrt(((a - b) ** 2).sum())), i) for i, b in good if i != q and len(a) == len(b))[:k]
    return out


def test_recall_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.4).astype(np.float32)
    vectors[500:1400] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4100, [0.0] * 16), (4200, [None] + [1.0] * 15), (4300, [float("nan")] * 16), (4400, [float("inf")] * 16),
             (None, [1.0] * 16), (4500, []), (4600, [1.0, 2.0]), (4700, [1.0, 2.5]), (7000, [3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = {i for i, _ in rows if i is not None and i % 100 == 0}
    got = {}
    for r in nearest(df, df.where("vec_id % 100 = 0"), 10, shard_vectors=900).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    want = {q: x for q, x in brute(rows, queries, 10).items() if x}
    assert got.keys() == want.keys()
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert [i for _, i in got[500]] == list(range(501, 511)) and got[4600] == want[4600]
    assert all(abs(s - dict((i, s) for s, i in want[q]).get(i, s)) < 1e-12 for q in want for s, i in got[q])


def test_very_large_components(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(30, [1e25, 1.0]), (31, [3e25, 1.0]), (32, [-1e30, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(df, df, 22).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == brute(rows, {i for i, _ in rows}, 22)
    beyond = spark.createDataFrame([(1, [1e200])], "vec_id long, embedding array<double>")
    assert nearest(spark.createDataFrame([(2, [1.0])], beyond.schema), beyond, 3).count() == 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(none, none, 10).count() == 0
