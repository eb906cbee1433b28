"""Removal of repeated byte strings against a count of every string."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewise.llm import repeated_bytes
from tablewise.llm.repeated_bytes import LENGTH
from tablewise.llm.run_length_index import repeated_windows


def expected(rows):
    raw = [(i, (text or "").encode()) for i, text in rows]
    times = Counter(b[k:k + LENGTH] for _, b in raw for k in range(len(b) - LENGTH + 1))
    out = []
    for i, b in raw:
        gone = [False] * len(b)
        for k in range(len(b) - LENGTH + 1):
            if times[b[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = [True] * LENGTH
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((str(i), len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out)


def made_up_corpus():
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdé fghij\n") for _ in range(n))

    shared = [prose(n) for n in (330, 345, 400, 500, 900, 2500)]
    rows = []
    for i in range(50):
        text = prose(rng.randrange(600))
        for _ in range(rng.randrange(3)):
            text += rng.choice(shared) + prose(rng.randrange(300))
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, "x" * 3000), (103, "ab" * 210), (104, prose(350) * 3), (7, rows[3][1]),
             (105, rows[3][1]), (9, rows[9][1]), (None, shared[5]), (None, rows[11][1]), (106, "é" * 199), (107, "é" * 201)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("group_bytes", [repeated_bytes.GROUP_BYTES, 0])
def test_equals_count_of_all_strings(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", group_bytes)
    rows = made_up_corpus()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, start string")
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected(rows)


def test_blocks_hold_whole_keys(monkeypatch):
    rng = random.Random(2)
    shared = [rng.randbytes(500) for _ in range(40)]
    pieces = sorted((k, i, shared[k] + bytes([i]) + rng.randbytes(rng.randrange(50))) for i in range(3) for k in range(40))
    rows = pa.table({"key": [p[0] for p in pieces], "rank": [p[1] for p in pieces], "text_key": [p[0] for p in pieces],
                     "start": pa.array([7] * len(pieces), pa.int32()), "piece": [p[2] for p in pieces]})
    for size, batch in ((3_000, 10), (3_000, 1_000), (1, 1), (10**9, 7)):
        monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", size)
        found = pa.Table.from_batches(list(repeated_bytes._index(iter(rows.to_batches(batch))))).to_pylist()
        assert sorted((r["text_key"], r["rank"], r["start"], r["end"]) for r in found) \
            == [(k, i, 7, 507) for k in range(40) for i in range(3)]


def test_text_has_only_whole_characters(spark):
    same = "".join(str(n) for n in range(200))
    docs = spark.createDataFrame([("a", f"one {same}é!", 1), ("b", f"two {same}ê?", 2)], "kept string, text string, doc_id long")
    assert sorted(map(tuple, repeated_bytes.without_repeated_bytes(docs).collect())) == [("a", "one!", 1), ("b", "two?", 2)]


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(max_size=30).map(lambda b: bytes(x % 3 for x in b)), min_size=1), st.integers(1, 6))
def test_index_finds_every_repeat(pieces, length):
    times = Counter(p[k:k + length] for p in pieces for k in range(len(p) - length + 1))
    found = sorted(zip(*(part.tolist() for part in repeated_windows(pieces, length))))
    assert found == [(i, k) for i, p in enumerate(pieces) for k in range(len(p) - length + 1)
                     if times[p[k:k + length]] > 1]
