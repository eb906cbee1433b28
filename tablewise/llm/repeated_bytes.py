"""Removal of every long byte string that occurs twice or more.

A string of 400 bytes is repeated if it also starts anywhere else, in another
text or in the same one.  All its occurrences go.

Repeats are found inside blocks, each with a run-length compressed index
(``run_length_index``).  So that equal strings meet in one block, texts are
cut by content: the smallest hash of the 100-byte strings inside a 400-byte
string is its key, and neighbouring strings of one key form a segment.  Only
segments whose key occurs again can hold a repeat.  Equal segments are counted
and need no index; the distinct segments of a key are indexed together.  A
key with more distinct text than one task should hold has its 400-byte
strings counted across tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tablewise.llm.corpus import KEYS, attach, copied_texts, keyed, read_corpus
from tablewise.llm.run_length_index import repeated_windows
from tablewise.llm.texts import BASE, SECOND_BASE, mix, powers, range_hashes, range_sums, small_batches, text_buffer
from tablewise.session import materialize
from tablewise.shipping import ship_package

LENGTH = 400
SEED = 100
SPAN = LENGTH - SEED + 1
BLOCK_BYTES = 1_000_000
GROUP_BYTES = 4_000_000


def _codes(data: np.ndarray) -> np.ndarray:
    return data.astype(np.uint64) + np.uint64(1)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbouring values."""
    n = len(values) - span + 1
    blocks = np.full(-(-len(values) // span) * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, span)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[span - 1:span - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into runs of 400-byte strings with one key.

    Returns the start and end byte of each segment, its key, and whether the
    key's 100-byte string occurs twice within it, as only then can it repeat
    a 400-byte string itself.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none.astype(bool)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_codes(data) * powers(BASE, len(data)), out=total[1:])
    seeds = mix((total[SEED:] - total[:-SEED]) * powers(pow(BASE, -1, 1 << 64), len(data) - SEED + 1))
    keys = _smallest(seeds, SPAN)

    whole = np.zeros(len(keys) + 1, dtype=bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[start:max(start, end - LENGTH + 1)] = True
    whole = whole[:len(keys)]
    begins, ends = whole.copy(), whole.copy()
    changes = keys[1:] != keys[:-1]
    begins[1:] &= changes | ~whole[:-1]
    ends[:-1] &= changes | ~whole[1:]
    # Two texts of 400 bytes or more never have neighbouring strings, as the
    # strings that cross their border lie between them.
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)

    # Where the seeds lie that are the smallest of some string.
    padded = np.zeros(len(keys) + 2 * SPAN - 2, dtype=np.uint64)
    padded[SPAN - 1:SPAN - 1 + len(keys)] = keys
    spots = np.flatnonzero(seeds == ~_smallest(~padded, SPAN))
    code = np.unique(np.concatenate([seeds[spots], keys[first]]), return_inverse=True)[1].astype(np.int64)
    width = len(data) + SPAN
    listed = np.sort(code[:len(spots)] * width + spots)
    wanted = code[len(spots):] * width
    times = np.searchsorted(listed, wanted + last + SPAN) - np.searchsorted(listed, wanted + first)
    return first, last + LENGTH, keys[first], times > 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per segment; ``content`` is a hash of all its bytes."""
    for batch in batches:
        for part in small_batches(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            start, end, key, twice = segments(data, offsets)
            text = np.searchsorted(offsets, start, side="right") - 1
            content = range_hashes(_codes(data), start, end, SECOND_BASE)
            columns = [key.view(np.int64), content.view(np.int64), twice, *[part.column(k).to_numpy()[text] for k in KEYS],
                       (start - offsets[text]).astype(np.int32), (end - offsets[text]).astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns],
                                  names=["key", "content", "twice", *KEYS, "start", "end"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments listed in ``parts``."""
    for batch in batches:
        for part in small_batches(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            raw, lists = data.tobytes(), part.column("parts")
            text = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            fields = lists.flatten()
            start, end = (fields.field(name).to_numpy() for name in ("start", "end"))
            pieces = [raw[a:b] for a, b in zip((offsets[text] + start).tolist(), (offsets[text] + end).tolist())]
            yield pa.record_batch([fields.field("key"), *[pa.array(part.column(k).to_numpy()[text]) for k in KEYS],
                                   pa.array(start), pa.array(pieces, pa.binary())],
                                  names=["key", *KEYS, "start", "piece"])


def _runs(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring offsets of one owner as runs: owner, first and last."""
    breaks = (np.diff(owner) != 0) | (np.diff(offset) != 1)
    first = np.concatenate([[True], breaks])[:len(owner)]
    last = np.concatenate([breaks, [True]])[:len(owner)]
    return owner[first], offset[first], offset[last]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of repeated strings.  Rows come sorted by key; a block
    takes whole keys until it is large enough."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        piece, offset = repeated_windows(rows.column("piece").to_pylist(), LENGTH)
        piece, first, last = _runs(piece, offset)
        start = rows.column("start").to_numpy()[piece]
        return pa.record_batch([*[pa.array(rows.column(k).to_numpy()[piece]) for k in KEYS],
                                pa.array((start + first).astype(np.int32)),
                                pa.array((start + last + LENGTH).astype(np.int32))], names=[*KEYS, "start", "end"])

    waiting, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column("piece").nbytes
        if size < BLOCK_BYTES:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        key = rows.column("key").to_numpy()
        filled = np.cumsum(np.fromiter(map(len, rows.column("piece").to_pylist()), np.int64, len(key))) // BLOCK_BYTES
        # The last key may go on in the next batch.
        edges = np.flatnonzero(key[1:] != key[:-1]) + 1
        done = 0
        for edge in edges.tolist():
            if filled[edge - 1] > filled[done] or edge == edges[-1]:
                yield search(rows.slice(done, edge - done))
                done = edge
        waiting = rows.slice(done).to_batches()
        size = sum(batch.column("piece").nbytes for batch in waiting)
    if waiting:
        yield search(pa.Table.from_batches(waiting).combine_chunks())


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every 400-byte string of each piece."""
    for batch in batches:
        for part in small_batches(batch, "piece", 200_000):
            data, offsets = text_buffer(part.column("piece"))
            counts = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(part.num_rows), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first, codes = offsets[row] + at, _codes(data)
            hashes = [range_hashes(codes, first, first + LENGTH, base).view(np.int64) for base in (BASE, SECOND_BASE)]
            start = (part.column("start").to_numpy()[row] + at).astype(np.int32)
            columns = [*hashes, *[part.column(k).to_numpy()[row] for k in KEYS], start, start + np.int32(LENGTH)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["one", "two", *KEYS, "start", "end"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges, per text, that repeated strings cover; ranges may overlap.
    ``docs`` has keys and texts, each text once."""
    ranges = "rank long, text_key long, start int, end int"
    cut = docs.mapInArrow(_cut, f"key long, content long, twice boolean, {ranges}")
    again = cut.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    found = materialize(cut.join(again.select("key"), "key"))

    where = F.struct(*KEYS, "start", "end")
    contents = materialize(found.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"), F.min(where).alias("where")))
    equal = found.join(contents.where("n > 1").select("key", "content"), ["key", "content"])

    size = F.col("where.end") - F.col("where.start")
    open_keys = contents.groupBy("key").agg(F.sum(size).alias("size"), F.count("*").alias("n"),
                                            F.max(F.col("twice") & (F.col("n") == 1)).alias("twice")) \
        .where("n > 1 or twice").select("key", (F.col("size") > GROUP_BYTES).alias("large"))
    wanted = contents.join(open_keys, "key").select("key", "large", "where.*")
    pieces = {}
    for large in (False, True):
        parts = materialize(wanted.where(F.col("large") == large).groupBy(*KEYS)
                            .agg(F.collect_list(F.struct("key", "start", "end")).alias("parts")))
        pieces[large] = attach(docs, parts, KEYS, "inner").select(*KEYS, "text", "parts") \
            .mapInArrow(_fetch, "key long, rank long, text_key long, start int, piece binary")

    indexed = pieces[False].repartition("key").sortWithinPartitions("key").mapInArrow(_index, ranges)
    strings = pieces[True].mapInArrow(_strings, f"one long, two long, {ranges}")
    common = strings.groupBy("one", "two").count().where("count > 1").select("one", "two")
    columns = [*KEYS, "start", "end"]
    return equal.select(columns).unionByName(indexed).unionByName(strings.join(common, ["one", "two"]).select(columns))


def _clean(docs: DataFrame, id_col: str, text_col: str, as_text: bool) -> DataFrame:
    """``doc``, a struct of all columns but the text, and what is left of the
    text, as bytes or as whole characters."""
    ship_package(docs.sparkSession)
    others = F.struct(*[name for name in docs.columns if name != text_col]).alias("doc")
    docs = keyed(docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"), others), "own_id", "own_text", "doc")
    copies = materialize(copied_texts(docs))
    originals = attach(docs, materialize(copies.where("later").select(*KEYS)), KEYS, "left_anti")
    ranges = materialize(repeated_ranges(originals).groupBy(*KEYS).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")))
    findings = materialize(ranges.join(copies.select(*KEYS, F.lit(True).alias("copy")), KEYS, "full"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                data, offsets = text_buffer(part.column("text"))
                removed, spans, kept = _without(data, offsets, part.column("ranges"), part.column("copy"))
                kept = pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary())
                yield pa.record_batch([part.column("doc"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), kept],
                                      names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    found = attach(docs, findings, KEYS, "left").select(
        "doc", "text", F.coalesce("ranges", nothing).alias("ranges"), F.coalesce("copy", F.lit(False)).alias("copy"))
    counts = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    kept = StructField("kept", StringType() if as_text else BinaryType())
    return found.mapInArrow(clean, StructType([found.schema["doc"], *counts, kept]))


def _without(data: np.ndarray, offsets: np.ndarray, ranges: pa.Array, copy: pa.Array
             ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Removed bytes, runs of them and the other bytes of each text.  A text
    that has a copy goes whole, if it is long enough to be a repeat."""
    text = np.repeat(offsets[:-1], np.diff(ranges.offsets.to_numpy()))
    edges = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(edges, text + ranges.flatten().field("start").to_numpy(), 1)
    np.add.at(edges, text + ranges.flatten().field("end").to_numpy(), -1)
    whole = copy.to_numpy(zero_copy_only=False) & (np.diff(offsets) >= LENGTH)
    np.add.at(edges, offsets[:-1][whole], 1)
    np.add.at(edges, offsets[1:][whole], -1)
    gone = np.cumsum(edges[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    borders = offsets[:-1][np.diff(offsets) > 0]
    begins[borders] = gone[borders]
    ends = np.cumsum(range_sums(~gone, offsets[:-1], offsets[1:])).tolist()
    raw = data[~gone].tobytes()
    return (range_sums(gone, offsets[:-1], offsets[1:]), range_sums(begins, offsets[:-1], offsets[1:]),
            [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without the bytes of repeated strings.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left.  Strings are judged on the
    input, not on what is left.  A null text is empty.  Repeated rows are
    copies of each other, with or without an id.  Other columns are left out.
    """
    return _clean(docs.select(id_col, text_col), id_col, text_col, False).select(
        F.col(f"doc.{id_col}").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their texts without repeated
    strings.  Characters that a removal cut in two go as well."""
    cleaned = _clean(docs, id_col, text_col, True)
    return cleaned.select(*[F.col("kept").alias(name) if name == text_col else F.col("doc")[name].alias(name)
                            for name in docs.columns])


def document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents, as counts and a digest."""
    left = remove_repeated_bytes(read_corpus(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
