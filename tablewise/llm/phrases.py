"""Collocations: phrases whose words occur together more often than apart.

Counting every run of two to four words of a corpus would shuffle mostly runs
that occur a few times.  A phrase can only be frequent if the phrases without
its first and without its last word are, so counting follows dynamic itemset
counting.  The documents are dealt into shards, which are scanned in a circle.
A phrase is counted from the scan after the one in which both its shorter
phrases reached the threshold, whatever the length, and until it has seen each
shard once.  Scanning ends when no phrase is left whose circle is open.

Which phrases have reached the threshold, and when, is sent to the tasks as a
table of one byte for each of a fixed number of hash values.  Phrases that share
a value may be counted without need, but no frequent one is missed and no count
is changed: counts are kept by the words themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.llm.texts import BASE, mix, range_hashes, text_buffer
from tablewise.session import materialize, new_output_dir, remove_output_dir
from tablewise.shipping import ship_package

LONGEST = 4
THRESHOLD = 30
MOST_PER_LANGUAGE = 2_000
# A phrase goes if a longer one holds it in this share of its places.
HELD_PERCENT = 80
SHARDS = 2
SLOTS, NEVER = 1 << 24, 255
SLICE_BYTES = 4_000_000

_WORD, _GAP, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x09, 0x20]] = _GAP
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOTHING, _SPACE, _TAB = (pa.scalar(text, pa.large_binary()) for text in (b"", b" ", b"\t"))


def _word_hashes(words: pa.Array, langs: np.ndarray) -> np.ndarray:
    """A hash of each word and the hash of its language."""
    data, offsets = text_buffer(words)
    return mix(range_hashes(data.astype(np.uint64) + np.uint64(1), offsets[:-1], offsets[1:]) ^ langs)


def _longer(shorter: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all but the last word, and of that."""
    return mix(shorter * np.uint64(BASE) + last)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang or "") for lang in langs.to_pylist()], dtype=np.uint64)


class _Slice:
    """The words of some whole pieces of text.

    ``words`` numbers them, equal for equal words of one language; ``terms``
    and ``langs`` hold the word and the number of the language for each of the
    ``distinct`` numbers.
    """

    def __init__(self, data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray, lang: np.ndarray):
        ink = np.zeros(len(data) + 1, dtype=bool)
        np.equal(kinds, _WORD, out=ink[1:])
        starts, ends = np.flatnonzero(ink[1:] & ~ink[:-1]), np.flatnonzero(~ink[1:] & ink[:-1])
        self.size = len(starts)
        # Words of one piece have as many breaks before them.
        self.piece = np.cumsum(kinds == _BREAK, dtype=np.int32)[starts]
        at = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = pa.py_buffer(_LOWER[data[ink[1:]]])
        found = pa.Array.from_buffers(pa.large_binary(), self.size, [None, pa.py_buffer(at), letters]).dictionary_encode()
        lang, terms = np.repeat(lang, np.diff(np.searchsorted(starts, offsets))), max(len(found.dictionary), 1)
        self.words, pairs = pd.factorize(lang.astype(np.int64) * terms + found.indices.to_numpy())
        self.distinct, self.langs = len(pairs), pairs // terms
        self.terms = found.dictionary.take(pa.array(pairs % terms))

    def keys(self, langs: pa.Array, first: np.ndarray, length: int) -> pa.Array:
        """Language and text of the runs of ``length`` words from ``first``."""
        runs = [self.terms.take(pa.array(self.words[first + i])) for i in range(length)]
        runs = pc.binary_join_element_wise(*runs, _SPACE) if length > 1 else runs[0]
        return pc.binary_join_element_wise(langs.take(pa.array(self.langs[self.words[first]])), runs, _TAB)


def _slices(batch: pa.RecordBatch, lang: np.ndarray, limit: int) -> Iterator[_Slice]:
    """The texts of a batch, each ending in a break, in parts of about
    ``limit`` bytes, cut at breaks."""
    data, offsets = text_buffer(batch.column("text"))
    kinds = _KINDS[data]
    breaks = np.flatnonzero(kinds == _BREAK) + 1
    cuts = np.unique(breaks[np.searchsorted(breaks, np.arange(limit, len(data), limit))])
    edges = np.unique([0, *cuts.tolist(), len(data)]).tolist()
    for start, end in zip(edges[:-1], edges[1:]):
        yield _Slice(data[start:end], kinds[start:end], np.clip(offsets, start, end) - start, lang)


def _first_places(codes: np.ndarray, n: int) -> np.ndarray:
    """Where each of the codes 0 to ``n - 1`` occurs first."""
    first = np.empty(n, dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first


def _counted(keys: pa.Array, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([keys.cast(pa.large_string()).cast(pa.string()), pa.array(starts.astype(np.int32)), pa.array(counts)],
                           names=["key", "start", "n"])


def _count_slice(part: _Slice, langs: pa.Array, scan: int, shards: int, reached: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases that this scan counts.

    ``reached`` tells in which scan the phrases of a hash value reached the
    threshold.  During the first circle the empty phrase counts every word.
    """
    words, n_words = part.words, part.distinct
    counts = np.bincount(words, minlength=n_words)
    if scan < shards:
        yield _counted(part.keys(langs, _first_places(words, n_words), 1), np.zeros(n_words), counts)
        totals = np.bincount(part.langs, counts, len(langs)).astype(np.int64)
        yield _counted(pc.binary_join_element_wise(langs, _NOTHING, _TAB), np.zeros(len(langs)), totals)
    single = _word_hashes(part.terms, _lang_hashes(langs)[part.langs])
    hashes, codes = single, words
    ready = reached[(hashes % np.uint64(len(reached))).astype(np.int64)][words]
    for length in range(2, LONGEST + 1):
        if part.size < length:
            return
        start = np.maximum(ready[:-1], ready[1:]).astype(np.int16) + 1
        if length == 2:
            start[part.piece[:-1] != part.piece[1:]] = NEVER
        at = np.flatnonzero(start <= min(scan, NEVER - 1))
        if not len(at):
            return
        last = words[at + length - 1]
        found, distinct = pd.factorize(codes[at] * n_words + last)
        places = _first_places(found, len(distinct))
        first = at[places]
        counting = start[first] + shards > scan
        if counting.any():
            yield _counted(part.keys(langs, first[counting], length), start[first][counting], np.bincount(found)[counting])
        if length < LONGEST:
            hashes = _longer(hashes[codes[first]], single[last[places]])
            ready, codes = np.full(len(start), NEVER, dtype=np.uint8), np.zeros(len(start), dtype=np.int64)
            # A phrase can't have reached the threshold before it was counted; its
            # hash value may have, through another phrase.
            ready[at] = np.maximum(reached[(hashes % np.uint64(len(reached))).astype(np.int64)][found], start[at])
            codes[at] = found


def _scan(texts: DataFrame, scan: int, shards: int, packed: Broadcast) -> DataFrame:
    """``key`` (language, tab, phrase), ``start``, the scan from which the
    phrase is counted, and ``n``, its occurrences in some part of ``texts``."""
    limit = SLICE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(zlib.decompress(packed.value), dtype=np.uint8)
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names = langs.dictionary.cast(pa.large_string()).cast(pa.large_binary())
            for part in _slices(batch, langs.indices.to_numpy(), limit):
                if part.size:
                    yield from _count_slice(part, names, scan, shards, reached)

    return texts.mapInArrow(run, "key string, start int, n long")


def _readable(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``length`` in words, ``n`` and ``start`` of counted keys."""
    phrase = F.substring_index("key", "\t", -1)
    length = F.when(phrase == "", 0).otherwise(1 + F.char_length(phrase) - F.char_length(F.replace(phrase, F.lit(" "))))
    return counts.select(F.expr("left(key, char_length(key) - char_length(substring_index(key, '\t', -1)) - 1)").alias("lang"),
                         phrase.alias("phrase"), length.alias("length"), "n", "start")


def _hash_values(phrases: DataFrame, slots: int) -> DataFrame:
    """``slot``, the place of each phrase in the table of hash values, from 1,
    and its ``start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase"), " ")
            first, sizes = words.offsets.to_numpy()[:-1], pc.list_value_length(words).to_numpy()
            names = batch.column("lang").dictionary_encode()
            lang = _lang_hashes(names.dictionary)[names.indices.to_numpy()]
            single = _word_hashes(words.flatten(), np.repeat(lang, sizes))
            hashes = single[first]
            for length in range(2, LONGEST):
                more = sizes >= length
                hashes[more] = _longer(hashes[more], single[first[more] + length - 1])
            yield pa.record_batch([pa.array((hashes % np.uint64(slots)).astype(np.int64) + 1), batch.column("start")], names=["slot", "start"])

    return phrases.select("lang", "phrase", "start").mapInArrow(run, "slot long, start int")


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", threshold: int = THRESHOLD,
                     shards: int = SHARDS) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces), its ``length`` in words
    and ``n``, its exact number of occurrences, for all phrases of up to four
    words that occur ``threshold`` times or more in their language.  The row
    with the empty phrase of length 0 counts all words.

    A to Z become small letters.  Words end at spaces and tabs, phrases also at
    line ends and ``.,;:!?``.  A null text has no words; a null language is
    ``und``.  Copies of a document count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dealt = new_output_dir(spark, "phrase-shards")
    docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.concat(F.coalesce(text_col, F.lit("")), F.lit("\n")).alias("text"),
                F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard")).write.partitionBy("shard").parquet(dealt)
    documents = spark.read.schema("lang string, text string, shard int").parquet(dealt)

    reached = np.full(SLOTS, NEVER, dtype=np.uint8)
    totals, path, scan, last_reached = None, None, 0, 0
    # What reached the threshold in a scan may start longer phrases in the next.
    while scan <= last_reached + shards:
        # The table is mostly empty, and each copy on an executor takes disk.
        packed = spark.sparkContext.broadcast(zlib.compress(reached, 1))
        counted = _scan(documents.where(F.col("shard") == scan % shards).select("lang", "text"), scan, shards, packed)
        merged = counted if totals is None else counted.unionByName(totals)
        merged = merged.groupBy("key", "start").agg(F.sum("n").alias("n"))
        counting = F.col("start") + shards > scan
        old, path = path, new_output_dir(spark, "phrase-counts")
        merged.where((F.col("start") + shards > scan + 1) | (F.col("n") >= threshold) | F.col("key").endswith("\t")).write.parquet(path)
        packed.destroy()
        totals = spark.read.parquet(path)
        if old:
            remove_output_dir(spark, old)
        # One bit for each hash value with a phrase above the threshold.
        frequent = _readable(totals.where(counting & (F.col("n") >= threshold)))
        fresh = _hash_values(frequent.where(F.col("length").between(1, LONGEST - 1)), SLOTS) \
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"), F.max("start").alias("start"))
        for bucket, bits, start in fresh.collect():
            # Where the hash value was set before, longer phrases follow the start.
            last_reached = max(last_reached, start)
            held = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
            view = reached[(bucket - 1) * len(held):bucket * len(held)]
            if (held & (view == NEVER)).any():
                view[held & (view == NEVER)] = scan
                last_reached = scan
        scan += 1
    remove_output_dir(spark, dealt)
    # Phrases that only seemed frequent may still be in their circle.
    return _readable(totals.where((F.col("n") >= threshold) | F.col("key").endswith("\t"))).drop("start")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r``, ``n`` and ``score`` of each phrase of two words or more.

    ``a`` counts the phrase.  Of its cuts in two, the one with the lowest score
    (the first of these) decides; ``l`` and ``r`` count the two parts, and the
    score is 1,000,000 when neither part occurs without the other.  ``n`` counts
    all words of the language.
    """
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("length") - F.col("cut")), " ").alias("tail"))
    single = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    for side, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(single.select("lang", F.col("part").alias(side), F.col("times").alias(count)), ["lang", side])
    # The product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(8,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    totals = counts.where("length = 0").select("lang", "n")
    return weakest.join(totals, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def held_phrases(counts: DataFrame, percent: int = HELD_PERCENT) -> DataFrame:
    """``lang`` and ``phrase`` of those that occur mostly within one longer phrase."""
    words = F.split("phrase", " ")
    spans = [(length, start, size) for length in range(3, LONGEST + 1) for size in range(2, length)
             for start in range(1, length - size + 2)]
    inner = F.array_compact(F.array(*[
        F.when(F.col("length") == length, F.array_join(F.slice(words, start, size), " ")) for length, start, size in spans]))
    longer = counts.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("most")) \
        .groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    return counts.join(longer, ["lang", "phrase"]).where(F.col("most").cast("decimal(19,0)") * 100 >= F.col("n").cast("decimal(19,0)") * percent) \
        .select("lang", "phrase")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", threshold: int = THRESHOLD,
                 most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The ``most`` best scored phrases of each language that no longer phrase
    mostly holds: ``lang``, ``rank`` from 1, ``phrase`` and the columns of
    ``score_phrases``.  Ties go to the more frequent phrase, then by bytes.
    Texts and languages are read as by ``frequent_phrases``; an empty table
    gives no rows."""
    counts = frequent_phrases(docs, text_col, lang_col, threshold)
    scored = score_phrases(counts).join(held_phrases(counts), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of a language are among the best of its parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))) \
        .where(F.col("rank") <= most)
    return materialize(
        best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(read_corpus(spark, data_dir))
