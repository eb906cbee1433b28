"""Quality rules for documents, run as a short-circuit cascade.

A document leaves the cascade at the first rule that rejects it, so later
rules only see what is left.  Before a run, each rule's cost and rejection
rate are measured on a sample, and rules that reject the most per second go
first.  A document is kept if no rule rejects it, so the order changes the
work and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.llm.texts import SECOND_BASE, Words, covered, mix, range_hashes, range_sums, small_batches
from tablewise.shipping import ship_package

SAMPLE_DOCS = 2_000
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"


def _bytes_in(wanted: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(wanted)] = True
    return table


_IS_SYMBOL = _bytes_in(SYMBOLS)
_IS_LETTER = _bytes_in(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


class Profile:
    """Counts of a column of texts, each worked out when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = Words(texts)

    def only(self, rows: np.ndarray) -> Profile:
        return Profile(self.texts.take(pa.array(np.flatnonzero(rows))))

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        return range_sums(flags, self.words.offsets[:-1], self.words.offsets[1:])

    @property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that do not continue a character."""
        return self._per_text(self.words.ink & (self.words.data & 0xC0 != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._per_text(_IS_SYMBOL[self.words.data])

    @cached_property
    def n_unspaced(self) -> np.ndarray:
        """Characters of scripts written without spaces between words: Thai,
        Lao, Burmese, Khmer, kana and Han."""
        lead = self.words.data
        then = np.append(lead[1:], 0)
        return self._per_text(
            (lead >= 0xE4) & (lead <= 0xE9) | (lead == 0xE3) & (then >= 0x81) | (lead == 0xF0) & (then >= 0xA0) & (then < 0xB4)
            | (lead == 0xE0) & (then >= 0xB8) & (then <= 0xBB) | (lead == 0xE1) & np.isin(then, (0x80, 0x81, 0x9E, 0x9F)))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        with_letter = range_sums(_IS_LETTER[self.words.data], self.words.starts, self.words.ends) > 0
        return range_sums(with_letter, self.words.first[:-1], self.words.first[1:])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the content hash of every line that has a word."""
        data, words = self.words.data, self.words
        edges = np.unique(np.concatenate([words.offsets, np.flatnonzero(data == 10) + 1]))
        line = np.unique(np.searchsorted(edges, words.starts, side="right") - 1)
        starts, ends = edges[line], edges[line + 1]
        ends = ends - (data[ends - 1] == 10)
        text = np.searchsorted(words.offsets, starts, side="right") - 1
        return text, range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        text, line = self._lines
        key = line ^ mix(text.astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        repeats = order[1:][key[order][1:] == key[order][:-1]]
        return np.bincount(text[repeats], minlength=len(self.texts))

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before them."""
        word, text = self.words.hashes(), self.words.text_of_word()
        again = np.zeros(len(word), dtype=bool)
        again[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
        return range_sums(again, self.words.first[:-1], self.words.first[1:])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in runs of eight that the text holds twice or more."""
        words = self.words
        first = words.windows(WINDOW_WORDS)
        text = words.text_of_word()[first].astype(np.uint64)
        key = range_hashes(words.hashes(), first, first + WINDOW_WORDS, SECOND_BASE) ^ mix(text + np.uint64(1))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(first), dtype=bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        inside = covered(first[twice], WINDOW_WORDS, len(words.starts))
        return range_sums(inside, words.first[:-1], words.first[1:])


Rule = Callable[[Profile], np.ndarray]

# Which texts each rule rejects.
RULES: dict[str, Rule] = {
    "few_words": lambda p: p.n_words < 20,
    "repeated_words": lambda p: 100 * p.n_repeat_words > 30 * p.n_words,
    "repeated_lines": lambda p: (p.n_dup_lines >= 4) & (100 * p.n_dup_lines > 30 * p.n_lines),
    "stutter": lambda p: 100 * p.n_stutters > 20 * p.n_words,
    "symbols": lambda p: 100 * p.n_symbols > 20 * p.n_words,
    # Without spaces, each character may be a word.
    "word_length": lambda p: (p.word_chars < 2 * p.n_words) | (p.word_chars > 15 * (p.n_words + p.n_unspaced)),
    "few_letters": lambda p: 100 * p.n_letter_words < 60 * p.n_words,
}


def passes(profile: Profile, order: list[str], rules: dict[str, Rule] = RULES) -> np.ndarray:
    """Positions of the texts that no rule rejects; each rule sees only what
    is left."""
    left = np.arange(len(profile.texts))
    for name in order:
        if not len(left):
            break
        rejected = rules[name](profile)
        if rejected.any():
            left, profile = left[~rejected], profile.only(~rejected)
    return left


def cheapest_first(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] = RULES,
                   sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by rejections per second, most first, measured on about
    ``sample_docs`` random documents.  Only one row per rule is collected."""
    ship_package(docs.sparkSession)
    total = docs.count()
    if not total:
        return list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(rules)
        for batch in batches:
            seconds, rejected = [], []
            for name in names:
                profile = Profile(batch.column("text"))
                began = time.process_time()
                rejected.append(int(rules[name](profile).sum()))
                seconds.append(time.process_time() - began)
            yield pa.record_batch([pa.array(names), pa.array(seconds), pa.array(rejected, pa.int64())],
                                  names=["rule", "seconds", "rejected"])

    sample = docs.select(F.col(text_col).alias("text")).sample(fraction=min(1.0, sample_docs / total), seed=1)
    rows = sample.mapInArrow(measure, "rule string, seconds double, rejected long") \
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    gain = {row["rule"]: row["rejected"] / (row["seconds"] + 1e-9) for row in rows}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def quality_filter(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that every rule accepts, with all their columns.

    A null or empty text has too few words and goes.
    """
    order = cheapest_first(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, text_col):
                yield part.take(pa.array(passes(Profile(part.column(text_col)), order)))

    return docs.mapInArrow(run, docs.schema)


def quality_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every document and whether the rules keep it.

    ``base_failed`` is true for texts of under 20 words, or with over 30 % of
    their words in repeated runs of eight.  A null text counts as empty.
    Repeated rows and null ids are kept; other columns are left out.
    """
    order = cheapest_first(docs, text_col)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                profile = Profile(part.column("text"))
                failed = RULES["few_words"](profile) | RULES["repeated_words"](profile)
                kept = np.zeros(part.num_rows, dtype=bool)
                kept[passes(profile, order)] = True
                yield pa.record_batch(
                    [part.column("id"), *[pa.array(getattr(profile, name), pa.int64()) for name in counts],
                     pa.array(failed), pa.array(kept)], names=["id", *counts, "base_failed", "kept"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = ", ".join(f"{name} long" for name in counts)
    return rows.mapInArrow(run, f"id {kind}, {fields}, base_failed boolean, kept boolean") \
        .withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return quality_counts(read_corpus(spark, data_dir))
