"""Collocations against a count of every run of words in plain Python."""

import random
import re
from collections import Counter

import pytest

from tablewise.llm import phrases
from tablewise.llm.phrases import collocations, frequent_phrases


def all_counts(rows):
    """{lang: Counter of tuples of words}; the empty tuple counts all words."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + size]) for size in (1, 2, 3, 4) for i in range(len(words) - size + 1))
    return counts


def expected(rows, threshold, most):
    out = []
    for lang, counts in all_counts(rows).items():
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= threshold}
        held = {longer[i:j] for longer, f in frequent.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                if j - i < len(longer) and 100 * f >= 80 * counts[longer[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in held:
                score, _, l, r = min((2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, counts[()], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_corpus(seed, docs=150):
    rng = random.Random(seed)
    common = ["the", "of", "Über", "x", " ", "a\x00b", "é"]
    sets = ["new york city", "once upon a time", "rock and roll", "state of the art", "Hot Dog", "to to to to to"]

    def text():
        out = ""
        for _ in range(rng.randrange(60)):
            out += rng.choice([rng.choice(common), rng.choice(sets), f"w{rng.randrange(400)}"])
            out += rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r\n", "! "])
        return out

    rows = [(text(), rng.choice(["en", "de", None, "und"])) for _ in range(docs)]
    return rows + [(None, "en"), ("", "fr"), ("...", None), rows[0], rows[0], ("of the " * 3000, "en"), ("word", "en")]


@pytest.mark.parametrize("shards, slice_bytes", [(3, 8_000_000), (1, 8_000_000), (5, 300)])
def test_equals_count_of_all_runs(spark, monkeypatch, shards, slice_bytes):
    monkeypatch.setattr(phrases, "SHARDS", shards)
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    rows = made_up_corpus(shards)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(4)
    counts = {(r.lang, r.phrase): r.n for r in frequent_phrases(docs, threshold=12, shards=shards).collect() if r.length}
    assert counts == {(lang, " ".join(phrase)): n for lang, own in all_counts(rows).items() for phrase, n in own.items()
                      if phrase and n >= 12}
    found = collocations(docs, threshold=12, most=25).collect()
    assert sorted(map(tuple, found)) == expected(rows, 12, 25)


def test_shared_hash_values_change_nothing(spark, monkeypatch):
    """With few hash values nearly every phrase seems frequent."""
    monkeypatch.setattr(phrases, "SLOTS", 1 << 15)
    rows = made_up_corpus(9)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations(docs, threshold=12, most=40).collect())) == expected(rows, 12, 40)


def test_late_phrases_that_share_hash_values_are_counted_whole(spark, monkeypatch):
    """Frequent words of the first text fill most hash values at once.  The words
    of the sets become frequent only with the last text."""
    monkeypatch.setattr(phrases, "SLOTS", 1 << 15)
    sets = ". ".join(f"a{i} b{i} c{i} d{i}" for i in range(60))
    rows = [(". ".join(f"f{i}. f{i}" for i in range(50_000)), "en"), ("", "en"), (sets, "en"), (sets, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    counts = {r.phrase: r.n for r in frequent_phrases(docs, threshold=2, shards=2).collect() if r.length > 1}
    assert counts == {" ".join(phrase): n for phrase, n in all_counts(rows)["en"].items() if len(phrase) > 1 and n >= 2}


def test_scores_of_very_frequent_phrases(spark):
    big = 8_000_000_000_000_000
    counts = spark.createDataFrame([("en", "", 0, 3 * big), ("en", "a", 1, big), ("en", "b", 1, big + 1), ("en", "a b", 2, big - 1)],
                                   "lang string, phrase string, length int, n long")
    assert [tuple(r) for r in phrases.score_phrases(counts).collect()] == \
        [("en", "a b", big - 1, big, big + 1, 3 * big, 2000000 * (big - 1) // (2 * big + 1))]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
