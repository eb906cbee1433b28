"""Licence scans against a word-by-word search, and licence expressions
against Python's own operators."""

import itertools
import random
import re

import pytest

from tablewise.llm.licences import BASE_PHRASES, NOTICES, evaluate, scan_licences, scan_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def places(words, phrase):
    phrase = phrase.split()
    return [at for at in range(len(words)) if words[at:at + len(phrase)] == phrase]


def expected(text):
    words = WORD.findall(lower_ascii(text or ""))
    base = {phrase: places(words, phrase) for phrase in BASE_PHRASES}
    starts = sorted(itertools.chain(*base.values()))
    base_labels = {BASE_PHRASES[phrase] for phrase, found in base.items() if found}
    labels = base_labels | {label for phrase, (label, _) in NOTICES.items() if places(words, phrase)}
    return (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)))


def made_up_texts():
    rng = random.Random(2)
    pieces = [*BASE_PHRASES, *NOTICES, "cc", "by", "BY cc", "License", "général", "ÀLL rights", "K", "x9", "all rights"]
    glue = [" ", "\n * ", "-", ", ", "\t", "\x7f", "  ", "", " ", "é", "_", "\x00"]
    texts = [None, "", " ", "...", "CC-BY", "cc by cc by", "Ｃc by", "all rights reserved" * 2, "a " * 300_000 + "CC BY\n"]
    for _ in range(300):
        text = "".join(rng.choice(glue) + rng.choice([str.upper, str.lower, str.title])(rng.choice(pieces))
                       for _ in range(rng.randrange(12)))
        texts.append(text)
    return texts


def test_equals_word_by_word_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][1:7]) == expected(text), text
        assert 0 <= found[i].score <= 1 and (found[i].score > 0) == bool(found[i].labels)


@pytest.mark.parametrize("seed", range(5))
def test_expressions_evaluate_as_in_python(seed):
    rng = random.Random(seed)

    def made(depth):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(["mit", "gpl-3.0", "isc", "sspl-1.0"])
        joined = f"{made(depth - 1)} {rng.choice(['and', 'or'])} {made(depth - 1)}"
        return f"({joined})" if rng.random() < 0.6 else joined

    for _ in range(200):
        expression = made(4)
        named = set(re.findall(r"[a-z]+-?[\d.]*", expression)) - {"and", "or"}
        want = eval(re.sub(r"[a-z]+-?[\d.]*", lambda m: m.group() if m.group() in ("and", "or") else
                           str(m.group() in ("mit", "isc")), expression))
        assert evaluate(expression.upper()) == (named, want), expression


@pytest.mark.parametrize("expression, named, usable", [
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, False),
    ("MIT OR", {"mit"}, True), ("(MIT", {"mit"}, True), ("(MIT OR (", {"mit"}, True), ("MIT AND (GPL-3.0 OR", {"mit", "gpl-3.0"}, False),
    ("MIT */ int main()", {"mit"}, True), ("MIT) AND GPL-3.0", {"mit"}, True), ("", set(), None), ("OR MIT", set(), None), ("()", set(), None),
    ("GPL-3.0 AND MIT OR ISC", {"gpl-3.0", "mit", "isc"}, True)])
def test_unusual_expressions(expression, named, usable):
    assert evaluate(expression) == (named, usable)


def test_exceptions_can_be_accepted():
    both = "gpl-2.0 with classpath-exception-2.0"
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {both, "mit"}) == ({"gpl-2.0", "mit"}, True)


def test_tags_in_source_files():
    found = scan_text("/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */\n# SPDX-License-Identifier: ISC\nint x;")
    assert found["labels"] == "gpl-2.0-only,isc,mit" and found["usable"] and found["score"] > 0.9
    assert found["expressions"] == ["(mit or gpl-2.0-only) */", "isc"] and found["n_base"] == 0
    assert scan_text("see the SPDX license identifiers")["labels"] == ""


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
