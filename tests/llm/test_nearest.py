"""Neighbours against a comparison with every vector."""

import numpy as np

from tablewise.llm import nearest
from tablewise.llm.corpus import read_corpus


def brute_force(ids, vectors, wanted=nearest.NEIGHBOURS):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for row in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[row]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != ids[row]][:wanted]
        out[int(ids[row])] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def search(rows):
    vectors = nearest.usable_vectors(rows)
    found = {}
    for row in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


def test_recall_on_embeddings(spark, data_root):
    rows = read_corpus(spark, f"{data_root}/sf0.1", "embeddings")
    table = rows.select("vec_id", "embedding").toPandas()
    expected = brute_force(table.vec_id.to_numpy(), np.stack(table.embedding).astype(np.float64))
    found = search(rows)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in near}) / len(near) for q, near in expected.items()]
    assert np.mean(hits) >= 0.95


def test_recall_with_many_lists(spark):
    """Random directions, the hardest case for lists."""
    vectors = np.random.default_rng(2).standard_normal((20_000, 64))
    expected = brute_force(np.arange(20_000), vectors)
    found = search(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in near}) / len(near) for q, near in expected.items()]
    assert np.mean(hits) >= 0.95


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (9, [2.0, 2.0]), (3, [0.5, 0.5]), (5, [1e300, 0.0]), (5, [1e300, 0.0]), (7, [-1.0, 0.0]),
            (8, [1e-300, 1e-300]), (10, None), (11, []), (12, [0.0, 0.0]), (13, [nan, 1.0]), (14, [inf, 1.0]),
            (15, [None, 1.0]), (16, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (50, [0.0, 1.0]), (100, None)]
    found = search(spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, list int"))
    half = 0.5 ** 0.5
    assert {q: [i for i, _ in near] for q, near in found.items()} == {0: [5, 3, 8, 9, 50], 50: [3, 8, 9, 0, 5]}
    np.testing.assert_allclose([s for _, s in found[0]], [1, half, half, half, 0], atol=1e-12)


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert search(spark.createDataFrame([], schema)) == {}
    assert search(spark.createDataFrame([(0, [1.0])], schema)) == {}
    assert search(spark.createDataFrame([(0, [1.0]), (1, [-2.0])], schema)) == {0: [(1, -1.0)]}
