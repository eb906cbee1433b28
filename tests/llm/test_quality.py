"""Quality counts against a plain-Python reading of each text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from tablewise.llm import quality

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = SPACE.findall(text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if SPACE.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside))


ODD_TEXTS = [None, "", " \n\t ", "one", "é漢 x\n\né漢 x\n", "a b c d e f g h " * 30, "## | $5 <b> &amp;\x0b%",
             "\n".join(["same line of text"] * 9 + [" same line of text"]), "word\x1cjoined \x85 here",
             " ".join(f"w{i}" for i in range(300))]


def test_counts_of_odd_texts(spark):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id here"), (3, "one")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_words int")
    found = quality.quality_counts(docs).collect()
    assert sorted((str(r.doc_id), tuple(r)[1:6]) for r in found) == sorted((str(i), counts(t)) for i, t in rows)
    for row in found:
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.kept and row.base_failed)
    kept = {row.doc_id for row in found if row.kept}
    assert kept == {9}
    assert {row.doc_id for row in quality.quality_filter(docs).collect()} == kept


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab é\n #"), min_size=1))
def test_counts_of_any_texts(texts):
    profile = quality.Profile(pa.array(texts, pa.string()))
    found = zip(profile.n_words, profile.word_chars, profile.n_symbols, profile.n_dup_lines, profile.n_repeat_words)
    assert [tuple(map(int, row)) for row in found] == [counts(text) for text in texts]


def test_rule_order_does_not_change_the_verdict():
    profile = quality.Profile(pa.array(ODD_TEXTS, pa.string()))
    assert list(quality.passes(profile, list(quality.RULES))) == list(quality.passes(profile, list(quality.RULES)[::-1]))


def test_scripts_without_spaces_have_no_long_words():
    """Made-up sentences, with a space only after each."""
    texts = ["".join(chr(first + (7 * i + k) % 40) for k in range(30)) + end for first, end in
             ((0x4E00, "。"), (0x3042, "。"), (0x0E01, ""), (0x1780, "។")) for i in range(25)]
    texts = [" ".join(texts[at:at + 25]) for at in range(0, 100, 25)]
    latin = " ".join("abcdefghijklmnopqrst" + str(i) for i in range(25))
    assert quality.RULES["word_length"](quality.Profile(pa.array([*texts, latin]))).tolist() == [False] * 4 + [True]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.quality_counts(docs).count() == 0
    assert quality.quality_filter(docs).count() == 0
