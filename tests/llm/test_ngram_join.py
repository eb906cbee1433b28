"""Links and classes against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tablewise.llm import ngram_join
from tablewise.llm.components import components


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or both and both / len(sets[i] | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    classes = {}
    for i, (doc_id, _) in enumerate(rows):
        classes.setdefault(root(i), []).append(doc_id)
    ids = {r: min((m for m in members if m is not None), default=None) for r, members in classes.items()}
    return sorted((str(doc_id), str(ids[root(i)]), links[i]) for i, (doc_id, _) in enumerate(rows)), len(classes)


def made_up_corpus():
    rng = random.Random(3)
    rows = []
    for i in range(0, 400, 4):
        words = [rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(rng.randrange(1, 400))]
        rows.append((i, " ".join(words)))
        for k in range(rng.randrange(4)):
            edited = list(words)
            for _ in range(rng.randrange(1 + len(words) // 40)):
                edited[rng.randrange(len(edited))] = "edit"
            rows.append((i + k + 1, "\n".join(edited)))
    rows += [(900, None), (901, ""), (902, " "), (903, "a b"), (904, "a  b"), (905, "b a"), (7000, rows[0][1]),
             (None, rows[1][1]), (None, "alone without an id"), (rows[5][0], rows[5][1]), (rows[6][0], "other text of one id")]
    return rows


def test_classes_and_links(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, rank int")
    found = ngram_join.near_duplicate_classes(docs).collect()
    expected, classes = brute_force(rows)
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in found) == expected
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == classes


def test_large_group_stays_together(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = []
    for i in range(300):
        edited = list(words)
        edited[rng.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(edited)))
    found = ngram_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 300


def test_every_link_of_a_large_group_counts(spark):
    """2,500 made-up copies of a text, each with one to four edited words."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(200)]
    rows, sets = [], np.zeros((2500, 196), dtype=np.float32)
    for i in range(2500):
        edited = list(words)
        where = rng.choice(200, rng.integers(1, 5), replace=False)
        for at in where:
            edited[at] = f"edit{i}"
        rows.append((i, " ".join(edited)))
        sets[i] = [not any(first <= at < first + 5 for at in where) for first in range(196)]
    # No two texts share a shingle with an edit.
    common = (sets @ sets.T).astype(np.float64)
    linked = common / (2 * 196 - common) >= 0.8
    np.fill_diagonal(linked, False)
    found = ngram_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == dict(enumerate(linked.sum(axis=1).tolist()))
    label = np.arange(2500)
    while (near := np.minimum(label, np.where(linked, label, 2500).min(axis=1))).tolist() != label.tolist():
        label = near
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(label.tolist()))


@pytest.mark.parametrize("edits, at_least, at_most", [(1, 1, 1), (5, 2, 3)])
def test_prefixes_shorten_for_weak_links(spark, monkeypatch, edits, at_least, at_most):
    """Pairs of made-up texts: one edited word leaves a similarity of 0.98, five
    leave 0.82, where long prefixes miss some."""
    depths, candidates = [], ngram_join.candidates
    monkeypatch.setattr(ngram_join, "candidates", lambda prefixes, depth: depths.append(depth) or candidates(prefixes, depth))
    rows = []
    for i in range(300):
        words = [f"w{i}-{k}" for k in range(250)]
        rows.append((2 * i, " ".join(words)))
        for edit in range(edits):
            words[20 + 40 * edit] = "edit"
        rows.append((2 * i + 1, " ".join(words)))
    found = ngram_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert at_least <= len(depths) <= at_most and depths == list(ngram_join.DEPTHS[:len(depths)])
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i in range(600)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_classes(docs).count() == 0
    assert ngram_join.keep_one_of_each(docs).count() == 0


def test_components_of_a_path(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**dict.fromkeys(order, 0), 100: 100, 101: 100}
