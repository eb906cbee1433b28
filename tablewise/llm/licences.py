"""Licence notices and licence tags in texts.

All known phrases are sought at once by an Aho-Corasick automaton over the
words of a text, so line breaks, punctuation and comment signs within a notice
do not matter.  One phrase introduces a machine-readable tag; the expression
behind it, such as ``(MIT OR Apache-2.0) AND GPL-2.0 WITH
Classpath-exception-2.0``, is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from math import prod

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.llm.texts import small_batches
from tablewise.shipping import ship_package

# Phrases that are always reported, with the label each gives.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# More phrases: label, and how surely the phrase means that the text bears the licence.
NOTICES = {
    "apache license": ("apache", 0.7),
    "apache license version 2 0": ("apache-2.0", 0.9),
    "artistic license": ("artistic", 0.7),
    "boost software license": ("bsl", 0.8),
    "bsd license": ("bsd", 0.7),
    "redistribution and use in source and binary forms": ("bsd", 0.95),
    "cc0": ("cc0", 0.7),
    "cc by nc": ("cc-by-nc", 0.9),
    "cc by nc nd": ("cc-by-nc-nd", 0.9),
    "cc by nc sa": ("cc-by-nc-sa", 0.9),
    "cc by nd": ("cc-by-nd", 0.9),
    "cc by sa": ("cc-by-sa", 0.9),
    "creative commons attribution": ("cc-by", 0.9),
    "creative commons attribution noncommercial": ("cc-by-nc", 0.9),
    "creative commons attribution sharealike": ("cc-by-sa", 0.9),
    "creativecommons org licenses by": ("cc-by", 0.9),
    "creativecommons org publicdomain zero": ("cc0", 0.9),
    "dedicated to the public domain": ("public-domain", 0.8),
    "eclipse public license": ("epl", 0.8),
    "general public license version 2": ("gpl-2.0", 0.9),
    "general public license version 3": ("gpl-3.0", 0.9),
    "affero general public license": ("agpl", 0.9),
    "lesser general public license": ("lgpl", 0.9),
    "isc license": ("isc", 0.8),
    "mit license": ("mit", 0.8),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.95),
    "mozilla public license": ("mpl", 0.8),
}
BASE_WEIGHT, TAG_WEIGHT = 0.6, 0.99
TAG = "spdx license identifier"

# Licences under which a text may be used with no more than attribution.
ACCEPTED = frozenset({"0bsd", "apache", "apache-2.0", "bsd", "bsd-2-clause", "bsd-3-clause", "bsl", "bsl-1.0", "cc-by",
                      "cc-by-3.0", "cc-by-4.0", "cc0", "cc0-1.0", "isc", "mit", "public-domain", "unlicense", "zlib"})

# A word is a run of a-z, 0-9 and everything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_GAPS = re.compile(rb"  +")
_TAG_LINE = re.compile(r"spdx[^0-9a-z\x80-\U0010ffff]+license[^0-9a-z\x80-\U0010ffff]+identifier(?![0-9a-z\x80-\U0010ffff])"
                       r"[\s:=\"']*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str, accepted: Iterable[str] = ACCEPTED) -> tuple[set[str], bool | None]:
    """The licences that an expression names, and whether it lets the text be
    used by a user who accepts ``accepted``.

    ``with`` binds before ``and``, and that before ``or``.  Of "or" one side
    must be accepted, of "and" both.  A licence with an exception is accepted
    if the licence is, or if ``accepted`` lists both together ("gpl-2.0 with
    classpath-exception-2.0").  Reading stops at the first token that does not
    continue the expression; an operator left without a right side is ignored,
    and open brackets close at the end.  Without any licence the second value
    is None.
    """
    accepted = accepted if isinstance(accepted, (set, frozenset)) else set(accepted)
    values: list[tuple[set[str], bool, str]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, right_fits, exception), (left, left_fits, licence) = values.pop(), values.pop()
        if operator == "with":
            both = f"{licence} with {exception}"
            values.append((left, left_fits or both in accepted, both))
        else:
            fits = (left_fits or right_fits) if operator == "or" else (left_fits and right_fits)
            values.append((left | right, fits, ""))

    wants_value, depth = True, 0
    for token in _TOKEN.findall(expression.lower()):
        if wants_value:
            if token == "(":
                waiting.append(token)
                depth += 1
            elif token == ")" or token in _PRECEDENCE:
                break
            else:
                values.append(({token}, token in accepted, token))
                wants_value = False
        elif token in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                apply()
            waiting.append(token)
            wants_value = True
        elif token == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        else:
            break
    if wants_value:
        # Operators and brackets at the end that nothing follows.
        while waiting and (waiting[-1] == "(" or len(values) <= sum(x != "(" for x in waiting)):
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return (values[0][0], values[0][1]) if values else (set(), None)


@cache
def _automaton() -> ahocorasick.Automaton:
    """Finds each phrase between spaces; its values are (phrase, length)."""
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", (phrase, len(phrase) + 2))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, accepted: Iterable[str] = ACCEPTED) -> dict:
    """What one text says about its licence; see ``scan_licences``."""
    raw = text.encode("utf-8", "surrogatepass")
    words = _GAPS.sub(b" ", b" " + raw.translate(_WORD_BYTES) + b" ").decode("latin-1")
    starts, base, weights, fits, tagged = [], set(), {}, [], False
    for end, (phrase, length) in _automaton().iter(words):
        if phrase in BASE_PHRASES:
            starts.append(end + 1 - length)
            base.add(BASE_PHRASES[phrase])
            weights.setdefault(BASE_PHRASES[phrase], BASE_WEIGHT)
        if phrase in NOTICES:
            label, weight = NOTICES[phrase]
            weights[label] = max(weight, weights.get(label, 0))
        tagged |= phrase == TAG
    fits += [label in accepted for label in weights]
    expressions = []
    if tagged:
        for line in _TAG_LINE.findall(text.lower()):
            named, usable = evaluate(line, accepted)
            if named:
                expressions.append(line.strip())
                fits.append(usable)
                weights |= dict.fromkeys(named, TAG_WEIGHT)
    return {
        "n_words": max(words.count(" ") - 1, 0), "n_base": len(starts),
        "first_word": words.count(" ", 0, min(starts)) if starts else None,
        "last_word": words.count(" ", 0, max(starts)) if starts else None,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(weights)),
        "score": 1 - prod(1 - weight for weight in weights.values()),
        "expressions": expressions, "usable": all(fits) if fits else None}


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  accepted: Iterable[str] = ACCEPTED) -> DataFrame:
    """One row per document with the licences that its text names.

    - ``n_words``; ``n_base``: places of the three base phrases, overlaps
      included; ``first_word`` and ``last_word``: the first and last word at
      which one starts, counted from 0 (null without any);
    - ``base_labels`` and ``labels``: distinct labels of the base phrases and
      of everything found, sorted and joined by commas (empty without any);
    - ``score``: how sure it is that the text bears a licence at all, from the
      weights of its labels as if they were independent (0 without any);
    - ``expressions``: the tags' expressions; ``usable``: whether everything
      found allows use by a user who accepts ``accepted`` (null if nothing was
      found).

    A null text is empty.  Repeated rows and null ids stay; other columns are
    left out.
    """
    ship_package(docs.sparkSession)
    accepted = frozenset(accepted)
    kinds = pa.schema([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("expressions", pa.list_(pa.string())), ("usable", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                found = pa.RecordBatch.from_pylist(
                    [scan_text(text.as_py() or "", accepted) for text in part.column("text")], kinds)
                yield pa.record_batch([part.column("id"), *found.columns], names=["id", *kinds.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
             "score double, expressions array<string>, usable boolean").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(read_corpus(spark, data_dir))
