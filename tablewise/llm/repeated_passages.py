"""Removal of passages that an earlier document already holds.

A window is a run of 50 words of one document.  A window goes if a document
with a smaller id holds the same run, wherever it starts.

Hashing every window of the corpus would shuffle a row per word.  Instead a
difference cover chooses the places to look at: of each 31 word positions
six, such that any two positions of any two texts reach a chosen position in
both after the same number of words, 30 at most.  Two equal windows therefore
share an anchor, a run of 20 words at a chosen position of both.  Only
documents that share an anchor with another one are looked at again, and only
their windows around shared anchors are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewise.llm.corpus import KEYS, attach, copied_texts, keyed, read_corpus
from tablewise.llm.texts import BASE, SECOND_BASE, Words, covered, range_hashes, range_sums, small_batches
from tablewise.session import materialize
from tablewise.shipping import ship_package

WINDOW = 50
# Every difference modulo 31 is one between two of these six.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1


def _positions(words: Words, first: np.ndarray) -> np.ndarray:
    """Word positions counted from the start of each text."""
    return (first - np.repeat(words.first[:-1], words.counts)[first]).astype(np.int32)


def _scan(docs: DataFrame, fields: str, emit: Callable[[pa.RecordBatch, Words], list[np.ndarray]]) -> DataFrame:
    """The rows that ``emit`` makes of each small batch of ``docs``."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                columns = emit(part, Words(part.column("text")))
                yield pa.record_batch([pa.array(column) for column in columns], names=names)

    return docs.mapInArrow(run, fields)


def _anchors(part: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """Every anchor of the texts that are long enough to hold a window."""
    first = words.windows(ANCHOR)
    chosen = np.isin(np.arange(PERIOD), COVER)[_positions(words, first) % PERIOD]
    chosen &= np.repeat(words.counts >= WINDOW, words.counts)[first]
    first = first[chosen]
    text = words.text_of_word()[first]
    anchor = range_hashes(words.hashes(), first, first + ANCHOR).view(np.int64)
    return [anchor, *[part.column(key).to_numpy()[text] for key in KEYS], _positions(words, first)]


def _windows(part: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """The windows that hold an anchor listed in ``spots``."""
    lists = part.column("spots")
    spots = np.repeat(words.first[:-1], np.diff(lists.offsets.to_numpy())) + lists.flatten().to_numpy()
    # A window holds an anchor that starts at most 30 words after it.
    near = covered(np.unique(spots), PERIOD, len(words.starts) + PERIOD)[PERIOD - 1:]
    first = words.windows(WINDOW)
    first = first[near[first]]
    text, hashes = words.text_of_word()[first], words.hashes()
    return [*[range_hashes(hashes, first, first + WINDOW, base).view(np.int64) for base in (BASE, SECOND_BASE)],
            *[part.column(key).to_numpy()[text] for key in KEYS], _positions(words, first)]


def _without(words: Words, spots: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """How many words the windows at ``spots`` cover in each text, and the
    other words, joined by one space."""
    first = np.repeat(words.first[:-1], np.diff(spots.offsets.to_numpy())) + spots.flatten().to_numpy()
    gone = covered(first, WINDOW, len(words.starts))
    removed, kept, raw = range_sums(gone, words.first[:-1], words.first[1:]), [], words.data.tobytes()
    for text, count in enumerate(removed.tolist()):
        own = raw[words.offsets[text]:words.offsets[text + 1]].split()
        if count:
            own = [word for word, out in zip(own, gone[words.first[text]:words.first[text + 1]].tolist()) if not out]
        kept.append(b" ".join(own))
    return removed, kept


def _with_findings(docs: DataFrame) -> DataFrame:
    """``docs``, a result of ``keyed``, beside the first words of the windows
    that go (``spots``) and whether an earlier document has the whole text
    (``copy``)."""
    texts = docs.select(*KEYS, "text")
    copies = materialize(copied_texts(texts).where("later").select(*KEYS))
    originals = attach(texts, copies, KEYS, "left_anti")
    anchors = _scan(originals, "anchor long, rank long, text_key long, spot int", _anchors)
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    suspects = materialize(anchors.join(shared, "anchor").groupBy(*KEYS).agg(F.collect_set("spot").alias("spots")))

    windows = _scan(attach(originals, suspects, KEYS, "inner"),
                    "one long, two long, rank long, text_key long, spot int", _windows)
    earliest = windows.groupBy("one", "two").agg(F.min("rank").alias("first"), F.max("rank").alias("last")) \
        .where("first < last").drop("last")
    repeated = materialize(windows.join(earliest, ["one", "two"]).where("first < rank")
                           .groupBy(*KEYS).agg(F.collect_set("spot").alias("spots")))
    no_spots = F.array().cast("array<int>")
    removals = repeated.withColumn("copy", F.lit(False)).unionByName(
        copies.select(*KEYS, no_spots.alias("spots"), F.lit(True).alias("copy")))
    return attach(docs, removals, KEYS, "left") \
        .withColumns({"spots": F.coalesce("spots", no_spots), "copy": F.coalesce("copy", F.lit(False))})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the words of windows that an earlier one holds.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space.  Windows are judged on the input, not on what
    is left.  A null text has no words.  Documents without an id come after
    all others; rows that share an id never remove each other's words.  Other
    columns are left out.
    """
    ship_package(docs.sparkSession)
    docs = keyed(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                words = Words(part.column("text"))
                removed, kept = _without(words, part.column("spots"))
                # A later copy loses everything, if it holds a window at all.
                for text in np.flatnonzero(part.column("copy").to_numpy(zero_copy_only=False) & (words.counts >= WINDOW)):
                    removed[text], kept[text] = words.counts[text], b""
                yield pa.record_batch([part.column("id"), pa.array(words.counts), pa.array(removed),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["id", "n_words", "n_removed", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return _with_findings(docs).select("id", "text", "spots", "copy") \
        .mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def _rest(words: Words, spots: pa.Array, copy: np.ndarray) -> list[bytes]:
    """The texts without the words of the windows at ``spots`` and the white
    space after each of them; all else stays as it is."""
    first = np.repeat(words.first[:-1], np.diff(spots.offsets.to_numpy())) + spots.flatten().to_numpy()
    text = words.text_of_word()
    gone = covered(first, WINDOW, len(words.starts)) | (copy & (words.counts >= WINDOW))[text]
    following = np.minimum(np.append(words.starts, len(words.data))[1:], words.offsets[1:][text])
    edges = np.zeros(len(words.data) + 1, dtype=np.int32)
    edges[words.starts[gone]] += 1
    edges[following[gone]] -= 1
    stays = np.cumsum(edges[:-1]) == 0
    ends = np.cumsum(range_sums(stays, words.offsets[:-1], words.offsets[1:])).tolist()
    raw = words.data[stays].tobytes()
    return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their texts without the windows
    that an earlier document holds.  The rest of a text keeps its white space."""
    ship_package(docs.sparkSession)
    others = F.struct(*[name for name in docs.columns if name != text_col]).alias("doc")
    found = _with_findings(keyed(docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"), others),
                                 "own_id", "own_text", "doc")).select("doc", "text", "spots", "copy")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                kept = _rest(Words(part.column("text")), part.column("spots"), part.column("copy").to_numpy(zero_copy_only=False))
                yield pa.record_batch([part.column("doc"), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc", "kept"])

    cleaned = found.mapInArrow(cut, StructType([found.schema["doc"], StructField("kept", StringType())]))
    return cleaned.select(*[F.col("kept").alias(name) if name == text_col else F.col("doc")[name].alias(name)
                            for name in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents, as counts and a digest."""
    left = remove_repeated_passages(read_corpus(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
