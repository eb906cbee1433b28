"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are put into lists around centres.  A query looks only into the lists
whose centres are nearest; how many is set for each table, so that they hold
nearly all true neighbours of some queries compared with every vector.  Within a list, vectors are turned by one random
rotation, which spreads their differences evenly over all dimensions, and
kept in blocks of dimensions.  After each block, the distance so far tells how
far a candidate is likely to be; a test with a fixed confidence drops those
that will not come among the nearest.  What is left is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.session import materialize
from tablewise.shipping import ship_package

NEIGHBOURS = 5
SAMPLE_ROWS = 20_000
MOST_LISTS = 1_024
# The lists looked into hold this share of the true neighbours of so many
# queries, or more.
LIST_RECALL, CHECKED_QUERIES = 0.97, 256
LIST_ROWS = 20_000
BLOCK = 16
# How many standard deviations a partial distance may mislead.
CONFIDENCE = 2.1
_ROUNDING = 1e-5


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0].astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component goes out first, so squares
    neither overflow nor vanish."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of unit vectors."""
    found = sample[np.random.default_rng(3).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-30), found)
    return found


def scan(query: np.ndarray, blocks: list[np.ndarray], wanted: int) -> np.ndarray:
    """Candidates that may be among the ``wanted`` nearest of a list.

    ``blocks`` hold some dimensions of all rotated candidates each.
    """
    size, dimensions = len(blocks[0]), sum(block.shape[1] for block in blocks)
    parts = np.split(query, np.cumsum([block.shape[1] for block in blocks])[:-1])
    # The nearest so far start with a few candidates measured in full.
    first = np.arange(min(size, 8 * wanted))
    known = sum(((block[first] - part) ** 2).sum(axis=1) for block, part in zip(blocks, parts))
    limit = np.partition(known, wanted - 1)[wanted - 1] if len(first) > wanted else np.inf
    left, distance, seen = np.arange(size), np.zeros(size, dtype=np.float32), 0
    for block, part in zip(blocks, parts):
        distance = distance + ((block[left] - part) ** 2).sum(axis=1)
        seen += block.shape[1]
        slack = 1 + CONFIDENCE / math.sqrt(seen) if seen < dimensions else 1.0
        stays = distance <= limit * slack ** 2 * seen / dimensions + _ROUNDING
        left, distance = left[stays], distance[stays]
    if len(left) > wanted:
        left = left[distance <= np.partition(distance, wanted - 1)[wanted - 1] + _ROUNDING]
    return left


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _search_list(queries: pa.Table, stored: pa.Table) -> pa.Table:
    """The nearest of one list's vectors for each query that looks there."""
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and stored.num_rows:
        asked, vectors, ids = unit(_matrix(queries["vector"])), unit(_matrix(stored["vector"])), stored["vec_id"].to_numpy()
        turn = rotation(vectors.shape[1])
        turned = vectors.astype(np.float32) @ turn
        blocks = [np.ascontiguousarray(turned[:, at:at + BLOCK]) for at in range(0, turned.shape[1], BLOCK)]
        for query_id, query, rotated in zip(queries["vec_id"].to_pylist(), asked, asked.astype(np.float32) @ turn):
            # One more than wanted, as the query may lie in the list itself.
            near = scan(rotated, blocks, NEIGHBOURS + int((ids == query_id).sum()))
            near = near[ids[near] != query_id]
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:NEIGHBOURS]
            found["query_id"] += [query_id] * len(best)
            found["vec_id"] += ids[near][best].tolist()
            found["score"] += score[best].tolist()
    return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Distinct ids with vectors that have a direction: not null, not zero,
    only finite components, and the table's most common length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")) \
        .where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).distinct()
    rows = materialize(rows)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (lengths.length if lengths else 0))


def lists_needed(stored: DataFrame, queries: DataFrame, around: np.ndarray) -> int:
    """How many of the nearest lists queries must look into, by a comparison
    of a bounded number of them with all ``stored`` vectors."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CHECKED_QUERIES).toArrow()
    if not some.num_rows or len(around) < 2:
        return len(around)
    asked, own = unit(_matrix(some["vector"])), some["vec_id"].to_numpy()
    near = asked @ around.T

    def run(batches):
        best, lists = np.full((len(asked), NEIGHBOURS), -np.inf), np.zeros((len(asked), NEIGHBOURS), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            score = asked @ unit(_matrix(batch.column("vector"))).T
            score[own[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            score = np.concatenate([best, score], axis=1)
            held = np.concatenate([lists, np.tile(batch.column("list").to_numpy(), (len(asked), 1))], axis=1)
            top = np.argpartition(-score, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
            best, lists = np.take_along_axis(score, top, axis=1), np.take_along_axis(held, top, axis=1)
        query, place = np.nonzero(best > -np.inf)
        held = lists[query, place]
        needed = (near[query] > near[query, held][:, None]).sum(axis=1) + 1
        yield pa.record_batch([pa.array(query), pa.array(best[query, place]), pa.array(needed)], names=["query", "score", "needed"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "needed")
    needed = stored.select("vec_id", "vector", "list").mapInArrow(run, "query long, score double, needed long") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).select("needed").toArrow()
    needed = np.sort(needed["needed"].to_numpy())
    return int(needed[math.ceil(LIST_RECALL * len(needed)) - 1]) if len(needed) else len(around)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The five nearest ``vectors`` found for each of ``queries``.

    Both come from ``usable_vectors``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller id.  A vector is no neighbour of its own id; ids with several
    vectors count with the nearest.  Centres come from a sample of at most
    about 20,000 vectors, but every vector is in a list.  Lists of over 20,000
    vectors are split, and queries look into all parts.
    """
    ship_package(vectors.sparkSession)
    total = vectors.count()
    count = min(MOST_LISTS, max(1, math.isqrt(total)))
    sample = vectors.select("vector").sample(fraction=min(1.0, SAMPLE_ROWS / max(total, 1)), seed=5).toArrow()
    if sample.num_rows < count:
        count = min(1, sample.num_rows)
    around = centres(unit(_matrix(sample["vector"])), count) if count else np.zeros((1, 0))
    count = len(around)

    def nearest_lists(rows: DataFrame, probes: int) -> DataFrame:
        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                near = unit(_matrix(batch.column("vector"))) @ around.T if count > 1 else np.zeros((batch.num_rows, 1))
                lists = np.argpartition(-near, probes - 1, axis=1)[:, :probes] if probes < count else \
                    np.tile(np.arange(count), (batch.num_rows, 1))
                lists = pa.array(lists.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"), lists],
                                      names=["vec_id", "vector", "lists"])

        return rows.mapInArrow(run, "vec_id long, vector array<double>, lists array<int>") \
            .select("vec_id", "vector", F.explode("lists").alias("list"))

    stored = materialize(nearest_lists(vectors, 1))
    probes = lists_needed(stored, queries, around)
    parts = stored.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    stored = stored.join(F.broadcast(parts), "list") \
        .select("list", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
    asked = nearest_lists(queries, probes).join(F.broadcast(parts), "list") \
        .select(F.col("list").alias("list"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                "vec_id", "vector")
    found = asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")) \
        .applyInArrow(_search_list, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, among all embeddings, of those whose id 50 divides."""
    vectors = materialize(usable_vectors(read_corpus(spark, data_dir, "embeddings")))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
