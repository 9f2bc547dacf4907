"""Recall against brute force, exact scores, and odd vectors."""

import os

import numpy as np

from keyflow.llm.neighbours import neighbour_report


def brute_force(rows, k=5, every=50):
    ids = np.array([i for i, _ in rows])
    v = np.array([x for _, x in rows], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = v @ v[q]
        score[q] = -2
        out[int(ids[q])] = [int(ids[i]) for i in np.lexsort((ids, -np.round(score, 12)))[: min(k, len(ids) - 1)]]
    return out


def test_recall_on_given_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    exact = brute_force([(r.vec_id, r.embedding) for r in table.collect() if r.embedding is not None and any(r.embedding)])
    got = {}
    for r in neighbour_report(table).collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(exact)
    assert np.mean([len(set(got[q]) & set(exact[q])) / len(exact[q]) for q in exact]) >= 0.95


def test_copies_ties_and_vectors_without_direction(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0], 0) for i in range(0, 200)] + [(200, [0.9, 0.1], 0), (250, [0.0, 0.0], 0), (300, None, 0), (350, [1.0, None], 0),
            (400, [nan, 1.0], 0), (450, [inf, 1.0], 0), (500, [1.0, 2.0, 3.0], 0), (501, [1.0, 2.0, 3.0], 0), (550, [], 0), (None, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, size int")
    got = {}
    for r in neighbour_report(table).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, round(r.score, 9)))
    assert set(got) == {0, 50, 100, 150, 200, 500}
    assert got[0] == [(i, i, 1.0) for i in range(1, 6)] and got[50] == [(i + 1, i, 1.0) for i in range(5)]
    assert [v for _, v, _ in got[200]] == [0, 1, 2, 3, 4] and [v for _, v, _ in got[500]] == [501]
    assert neighbour_report(table.limit(0)).count() == 0
