"""Targets against a plain-Python sharing, and how near the mix comes."""

import random
from collections import Counter, defaultdict

import pytest

from tablewise.llm import mixing


def targets(sizes):
    names = sorted((name for name in sizes if name is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    held, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(held.values())
        share = {name: left * weight[name] / sum(weight[n] for n in free) for name in free}
        above = {name for name in free if share[name] > 3 * sizes[name]}
        if not above:
            return held | share
        held |= {name: 3 * sizes[name] for name in above}
        free -= above
    return held


def run(spark, rows):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, source string, text string, copies int")
    return mixing.mix_sources(mixing.with_sizes(docs)).collect()


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "ö", "z", None, "tiny" if i % 50 == 0 else "b"]),
             " \n".join(["w"] * int(rng.paretovariate(1.1) * 5))) for i in range(3000)]
    rows += [(5000, "nothing", ""), (5001, "nothing", None), (None, "a", "x y"), (7, rows[7][1], rows[7][2])]
    found = run(spark, rows)
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len((t or "").split())) for i, _, t in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        assert 0 <= row.copies <= 3
        sizes[row.source] += row.size
        taken[row.source] += row.copies * row.size
    wanted = targets(sizes)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(wanted[row.source])
    for source in sizes:
        assert taken[source] == pytest.approx(wanted[source], rel=0.01, abs=5)
    assert Counter((r.doc_id, r.copies) for r in run(spark, rows[::-1])) == Counter((r.doc_id, r.copies) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "one two"), (1, "a", "one two")]])
def test_small_tables(spark, rows):
    found = run(spark, rows)
    assert [r.copies for r in found] == [int(r.size > 0) for r in found] and len(found) == len(rows)
