"""Passage removal against a comparison of every pair of windows."""

import random
import re

import pytest

from tablewise.llm import corpus, repeated_passages
from tablewise.llm.repeated_passages import COVER, PERIOD, WINDOW

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    last = float("inf")
    earliest = {}
    split = [(last if i is None else i, SPACE.findall(text or "")) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k:k + WINDOW])
            earliest[window] = min(i, earliest.get(window, last))
    out = []
    for (doc_id, _), (i, words) in zip(rows, split):
        gone = {j for k in range(len(words) - WINDOW + 1) if earliest[tuple(words[k:k + WINDOW])] < i
                for j in range(k, k + WINDOW)}
        out.append((str(doc_id), len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


def made_up_corpus():
    rng = random.Random(5)

    def prose(n):
        return [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(n)]

    shared = [prose(n) for n in (49, 50, 51, 75, 120, 300)]
    rows = []
    for i in range(60):
        words = prose(rng.randrange(0, 90))
        for _ in range(rng.randrange(3)):
            words += rng.choice(shared) + prose(rng.randrange(40))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(100, None), (101, ""), (102, "é " * 400), (7, rows[3][1]), (103, rows[3][1]), (104, rows[5][1]),
             (None, rows[8][1]), (None, " ".join(shared[4])), (9, rows[9][1]), (105, "x y " * 100), (106, "y x " * 80)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("broadcast", [corpus.BROADCAST_VALUES, 0])
def test_equals_comparison_of_all_windows(spark, monkeypatch, broadcast):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", broadcast)
    rows = made_up_corpus()
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, spot int")
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == expected(rows)


def test_any_two_positions_reach_the_cover_together():
    for shift in range(PERIOD):
        assert any(k % PERIOD in COVER and (k + shift) % PERIOD in COVER for k in range(PERIOD))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(docs).count() == 0
