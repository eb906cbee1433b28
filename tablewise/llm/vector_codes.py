"""Vectors compressed to a few bytes by codebooks (product quantization).

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook.  The codebooks are fitted to all
vectors by Lloyd's rounds: assign every part, then move every entry to the
mean of its parts.  All arithmetic is on integers, so results do not depend on
how the rows are dealt to tasks.

Most parts keep their entry from round to round.  To see that without looking
at the whole codebook, every part carries a short list of the entries that came
next, a lower bound on the distance to each, and one outer bound for all
entries that are not on the list (the adaptive bounds of Drake and Hamerly).
When entries move, bounds shrink by as much.  A part whose nearest bound still
exceeds the distance to its own entry stays; otherwise it is compared, in whole
numbers, with as much of the list as the bounds leave open, or with the whole
codebook.  The length of the lists follows what the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.session import materialize, new_output_dir, remove_output_dir
from tablewise.shipping import ship_package

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# The first lists are this long; later ones are as long as this share of the
# parts needed in the round before, but no shorter than the minimum.
LIST, LIST_SHARE, SHORTEST_LIST = 16, 0.98, 4
BATCH_ROWS = 8_192
# Bounds are rounded down by more than single precision loses.
_DOWN = 1 - 1e-6


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry, both of integers."""
    top = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * points.shape[1] * top * top < 1 << 53:
        # Whole numbers this small stay exact in double precision.
        a, b = points.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    out = np.empty((len(points), len(entries)), dtype=np.int64)
    for at, entry in enumerate(entries):
        out[:, at] = ((points - entry) ** 2).sum(axis=1)
    return out


class PartLists:
    """The nearest entries of some parts, as far as they are known.

    ``near[:, 0]`` is a part's own entry and ``near[:, 1:]`` its list.
    ``low[:, i]`` is a lower bound on the distance to ``near[:, i + 1]``, and
    the last column one on the distance to every entry off the list.
    """

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low

    @classmethod
    def searched(cls, points: np.ndarray, entries: np.ndarray, length: int) -> tuple[PartLists, np.ndarray]:
        """Lists from a look at the whole codebook, and the distances to the
        own entries; ties go to the lower entry."""
        distance = squared_distances(points, entries)
        rows = np.arange(len(points))
        own = distance.argmin(axis=1)
        best = distance[rows, own]
        distance[rows, own] = np.iinfo(np.int64).max
        length = min(length, len(entries) - 1)
        if length + 1 < len(entries):
            others = np.argpartition(distance, length, axis=1)[:, :length + 1]
        else:
            others = np.tile(np.arange(len(entries)), (len(points), 1))
        ranks = np.take_along_axis(distance, others, axis=1).argsort(axis=1)
        others = np.take_along_axis(others, ranks, axis=1)[:, :length + 1]
        low = np.sqrt(np.take_along_axis(distance, others, axis=1).astype(np.float64)) * _DOWN
        return cls(np.concatenate([own[:, None], others[:, :length]], axis=1), low), best

    def follow(self, points: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bring the lists up to date after each entry moved by ``moved``.

        Returns the exact distances to the own entries, and how many places of
        its list each part needed (one more than it has: the whole codebook).
        """
        near, low, length = self.near, self.low, self.near.shape[1] - 1
        best = ((points - entries[near[:, 0]]) ** 2).sum(axis=1)
        low[:, :length] -= moved[near[:, 1:]]
        low[:, length] -= moved.max(initial=0)
        # Every bound also holds for the places behind it.
        low[:] = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        needed = (low <= np.sqrt(best.astype(np.float64))[:, None] * (1 + 1e-9)).sum(axis=1)

        some = np.flatnonzero((needed > 0) & (needed <= length))
        if len(some):
            places = int(needed[some].max()) + 1
            listed = near[some, :places]
            distance = ((points[some][:, None, :] - entries[listed]) ** 2).sum(axis=2)
            order = np.lexsort((listed, distance), axis=1)
            distance = np.take_along_axis(distance, order, axis=1)
            near[some, :places] = np.take_along_axis(listed, order, axis=1)
            low[some, :places - 1] = np.sqrt(distance[:, 1:].astype(np.float64)) * _DOWN
            best[some] = distance[:, 0]
        rest = np.flatnonzero(needed > length)
        if len(rest):
            fresh, best[rest] = PartLists.searched(points[rest], entries, length)
            near[rest], low[rest] = fresh.near, fresh.low
        return best, needed

    def cut(self, length: int) -> PartLists:
        """The same lists with at most ``length`` places."""
        if length >= self.near.shape[1] - 1:
            return self
        # Bounds are in order, so the first one cut off holds for all others.
        return PartLists(self.near[:, :length + 1], self.low[:, :length + 1])


def _rows(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), PARTS, -1)


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _assign(points: DataFrame, books: np.ndarray, moved: np.ndarray | None, length: int) -> DataFrame:
    """``points`` with their nearest entries in ``books`` (``near``, ``low``),
    the summed ``error`` and how much of the lists was ``needed``.  With
    ``moved``, the points bring lists from the round before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            parts = np.split(_rows(batch.column("vector")), PARTS, axis=1)
            near, low, error, needed = [], [], 0, np.zeros(batch.num_rows, dtype=np.int64)
            if moved is not None:
                old_near, old_low = _unpacked(batch.column("near"), np.uint8), _unpacked(batch.column("low"), np.float32)
            for at, part in enumerate(parts):
                if moved is None:
                    lists, best = PartLists.searched(part, books[at], length)
                else:
                    lists = PartLists(old_near[:, at].astype(np.int64), old_low[:, at].astype(np.float64))
                    best, places = lists.follow(part, books[at], moved[at])
                    needed = np.maximum(needed, places)
                    lists = lists.cut(length)
                near.append(lists.near)
                low.append(lists.low)
                error = error + best
            low = np.stack(low, axis=1)
            yield pa.record_batch(
                [batch.column("id"), batch.column("label"), batch.column("vector"),
                 _packed(np.stack(near, axis=1).astype(np.uint8)),
                 _packed((low - np.abs(low) * (1 - _DOWN)).astype(np.float32)), pa.array(error), pa.array(needed)],
                names=["id", "label", "vector", "near", "low", "error", "needed"])

    kinds = dict(points.dtypes)
    return points.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, vector array<int>, near binary, "
                                  "low binary, error long, needed long")


def _sums(assigned: DataFrame, entries: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per part and entry the number of parts and their componentwise sums, and
    how many rows needed how many places of their lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            near = _unpacked(batch.column("near"), np.uint8)[:, :, 0]
            counts, sums = [], []
            for at, part in enumerate(np.split(_rows(batch.column("vector")), PARTS, axis=1)):
                counts.append(np.bincount(near[:, at], minlength=entries))
                # A batch is small enough for sums to stay exact as doubles.
                sums.append(np.stack([np.bincount(near[:, at], column, entries) for column in part.T], axis=1))
            counts, sums = np.concatenate(counts), np.concatenate(sums).astype(np.int64)
            used = np.flatnonzero(counts)
            places = np.bincount(batch.column("needed").to_numpy())
            slots = np.concatenate([used, -1 - np.arange(len(places))])
            sums = np.concatenate([sums[used], np.zeros((len(places), width), np.int64)])
            yield pa.record_batch([pa.array(slots), pa.array(np.concatenate([counts[used], places])), pa.array(list(sums))],
                                  names=["slot", "n", "sums"])

    found = assigned.select("vector", "near", "needed").mapInArrow(run, "slot long, n long, sums array<long>") \
        .groupBy("slot").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]).toArrow()
    table = np.stack([column.to_numpy() for column in found.columns], axis=1)
    counts, sums = np.zeros(PARTS * entries, np.int64), np.zeros((PARTS * entries, width), np.int64)
    entry = table[table[:, 0] >= 0]
    counts[entry[:, 0]], sums[entry[:, 0]] = entry[:, 1], entry[:, 2:]
    places = table[table[:, 0] < 0]
    needed = np.zeros(ENTRIES + 1, np.int64)
    needed[-1 - places[:, 0]] = places[:, 1]
    return counts.reshape(PARTS, entries), sums.reshape(PARTS, entries, width), needed


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the vector in whole numbers (``floor(1024 x)``) of
    every row whose vector has only finite components and the table's most
    common length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("top")) \
        .orderBy(F.desc("n"), "width").first()
    width = widths.width if widths else 0
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    if width and 4 * width * (SCALE * widths.top + 1) ** 2 >= 1 << 63:
        raise ValueError(f"components up to {widths.top} are too large for exact distances")
    return rows.where((F.size("vector") == width) & (F.size("vector") > 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")))


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    Returns a table of ``id_col``, ``label_col``, ``code`` (one byte a part)
    and ``error``, the squared distance between a scaled vector and its
    entries, and the codebooks as integers by part, entry and component.

    A codebook starts as the parts of the vectors with the 256 smallest ids
    (fewer, if there are fewer), null ids last and repeated ids by vector.
    Ties go to the lower entry; an entry without parts stays where it is.  Null
    vectors, and those with null or non-finite components or another length
    than most, are left out; null ids and labels stay.  Other columns are left
    out.  An empty table gives no codes and empty codebooks.
    """
    spark = rows.sparkSession
    ship_package(spark)
    points = materialize(scaled_vectors(rows, id_col, vector_col, label_col))
    first = points.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"]
    if not len(first):
        names = points.select(F.col("id").alias(id_col), F.col("label").alias(label_col),
                              F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
        return names, np.zeros((PARTS, 0, 0), np.int64)
    books = np.stack(np.split(_rows(first.combine_chunks()), PARTS, axis=1))
    entries, width = books.shape[1:]

    state, path, moved, length = points, None, None, min(LIST, entries - 1)
    for turn in range(ROUNDS + 1):
        last, path = path, new_output_dir(spark, "vector-codes")
        _assign(state, books, moved, length).write.parquet(path)
        state = spark.read.parquet(path)
        if last:
            remove_output_dir(spark, last)
        if turn < ROUNDS:
            counts, sums, needed = _sums(state, entries, width)
            means = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
            moved = np.sqrt(((means - books).astype(np.float64) ** 2).sum(axis=2)) * (1 + 1e-9)
            books = means
            if turn:
                enough = int(np.searchsorted(np.cumsum(needed), LIST_SHARE * needed.sum()))
                length = min(length, max(enough, SHORTEST_LIST))
    codes = F.concat(*[F.substring("near", 1 + part * (length + 1), 1) for part in range(PARTS)])
    return state.select(F.col("id").alias(id_col), F.col("label").alias(label_col), codes.alias("code"), "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of all embeddings with
    its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_corpus(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
