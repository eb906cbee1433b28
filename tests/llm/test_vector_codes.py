"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from tablewise.llm import vector_codes
from tablewise.llm.vector_codes import PARTS, PartLists, compress_vectors, embedding_codes, squared_distances


def expected(rows, rounds=4, entries=256):
    """{id: (code, error)} and the codebooks, in plain Python integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // PARTS
    cut = [[v[p * width:(p + 1) * width] for p in range(PARTS)] for _, v in kept]
    books = [[parts[p] for parts in cut[:entries]] for p in range(PARTS)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(PARTS):
            held = {}
            for parts in cut:
                held.setdefault(nearest(parts[p], books[p])[1], []).append(parts[p])
            for at, members in held.items():
                books[p][at] = [sum(column) // len(members) for column in zip(*members)]
    found = {}
    for (i, _), parts in zip(kept, cut):
        best = [nearest(part, book) for part, book in zip(parts, books)]
        found[i] = (bytes(at for _, at in best), sum(error for error, _ in best))
    return found, books


def made_up_vectors(n, spread, seed):
    """Clustered vectors on a coarse grid, so that distances often tie."""
    rng = random.Random(seed)
    middles = [[rng.randint(-6, 6) / 8 for _ in range(8)] for _ in range(40)]
    return [(i, [x + rng.randint(-spread, spread) / 64 for x in rng.choice(middles)], i % 3 or None) for i in range(n)]


@pytest.mark.parametrize("n, spread", [(900, 9), (700, 0), (100, 30), (3, 5), (1, 1)])
def test_equals_full_comparison(spark, n, spread):
    rows = made_up_vectors(n, spread, seed=n)
    rows += [(5000, None, 1), (5001, [None] * 8, 1), (5002, [float("nan")] + [0.0] * 7, 1), (5003, [float("inf")] * 8, None)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, near string")
    codes, books = compress_vectors(table.repartition(5))
    want, want_books = expected(rows)
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want


def test_lists_answer_without_the_codebook():
    """Entries that hardly move leave most parts to their bounds."""
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-2000, 2000, (3000, 4)), rng.integers(-2000, 2000, (256, 4))
    lists, _ = PartLists.searched(points, entries, 16)
    nudged = entries + rng.integers(-3, 4, entries.shape)
    moved = np.sqrt(((nudged - entries) ** 2).sum(axis=1))
    best, needed = lists.follow(points, nudged, moved)
    distance = squared_distances(points, nudged)
    assert (lists.near[:, 0] == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
    assert (needed == 0).mean() > 0.8 and (needed <= 16).all()


def test_large_components_stay_exact():
    points = np.array([[2**26, 1], [2**26 - 1, 2]])
    entries = np.array([[-2**26, 0], [2**26, 2]])
    assert squared_distances(points, entries).tolist() == \
        [[2**54 + 1, 1], [(2**27 - 1) ** 2 + 4, 1]]


def test_job_adds_labels_and_digest(spark, tmp_path):
    rows = made_up_vectors(300, 6, seed=8)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = expected(rows)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {i: label for i, _, label in rows}
    per_label = {label: sum(want[i][1] for i in want if labels[i] == label) for label in set(labels.values())}
    assert sorted(map(tuple, embedding_codes(spark, str(tmp_path)).collect())) == sorted(
        (i, code.hex(), error, per_label[labels[i]], digest) for i, (code, error) in want.items())


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).collect() == []
