"""Near-duplicate documents by a similarity join on word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
runs is 0.8 or more.  Candidates come from a MinHash LSH forest: each tree
orders the texts by a sequence of min-hashes of its own, and texts that share
a prefix of it meet in a node.  The join starts with long prefixes, which few
unlike texts share, and shortens them until the links found make up nearly all
that there should be: a link of known similarity meets with a known chance.
Every candidate pair is compared by its full sets.

Equal texts count as one.  Texts that meet in nodes of more than eight texts,
directly or through others, form a group.  All pairs of a group are compared,
block by block inside tasks, which give back how many links each text has and
one link that leads to the rest of its class, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.components import components
from tablewise.llm.corpus import KEYS, NO_ID, attach, keyed, read_corpus
from tablewise.llm.texts import Words, mix, range_hashes, small_batches
from tablewise.session import materialize
from tablewise.shipping import ship_package

SHINGLE = 5
SIMILARITY = 0.8
TREES = 32
# Prefixes of so many min-hashes are tried in turn.  Of the weakest links 99.7 %
# meet in the longest, and all but 1 in 10,000 in the shortest.
DEPTHS = (8, 7, 6)
RECALL = 0.9995
SMALL_NODE = 8
# A block of a group has about so many texts and shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 1_000, 2_000_000
COLUMNS = 4_096

_random = np.random.default_rng(11)
_SCALE = _random.integers(0, 1 << 63, (DEPTHS[0], TREES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 1 << 63, (DEPTHS[0], TREES), dtype=np.uint64)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle.  A text of one to four words has a
    single one, all of it."""
    first = words.windows(SHINGLE)
    short = words.first[:-1][(words.counts > 0) & (words.counts < SHINGLE)]
    first = np.sort(np.concatenate([first, short]))
    text = words.text_of_word()[first]
    return text, range_hashes(words.hashes(), first, np.minimum(first + SHINGLE, words.first[text + 1]))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that a text is in: for each depth, one of every tree."""
    for batch in batches:
        for part in small_batches(batch, "text"):
            text, shingle = shingles(Words(part.column("text")))
            if not len(text):
                continue
            starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            prefix = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(starts), 1))
            nodes = {}
            for depth, (scales, shifts) in enumerate(zip(_SCALE, _SHIFT), 1):
                least = [np.minimum.reduceat(shingle * a + b, starts) for a, b in zip(scales, shifts)]
                nodes[depth] = prefix = mix(prefix ^ mix(np.stack(least, axis=1)))
            nodes = np.concatenate([nodes[depth] for depth in DEPTHS], axis=1).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(nodes.ravel()), nodes.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.record_batch([*[pa.array(part.column(k).to_numpy()[text[starts]]) for k in KEYS], lists],
                                  names=[*KEYS, "prefixes"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, "text"):
            text, shingle = shingles(Words(part.column("text")))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.view(np.int64)))
            yield pa.record_batch([*[part.column(k) for k in KEYS], lists], names=[*KEYS, "shingles"])


def _node() -> Column:
    return F.struct(*KEYS)


def candidates(prefixes: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` that meet in small nodes of this depth, and the
    ``group`` of each ``node`` that is in a large one.  Pairs within a group are
    left out."""
    nodes = F.slice("prefixes", DEPTHS.index(depth) * TREES + 1, TREES)
    members = prefixes.select(_node().alias("b"), F.explode(nodes).alias("prefix"))
    nodes = members.groupBy("prefix").agg(F.count("*").alias("n"), F.min("b").alias("first")).where("n > 1")
    met = materialize(members.join(nodes, "prefix"))
    groups = materialize(components(met.where((F.col("n") > SMALL_NODE) & (F.col("first") < F.col("b")))
                                    .select(F.col("first").alias("a"), "b")).withColumnRenamed("label", "group"))
    small = met.where(F.col("n") <= SMALL_NODE).select("prefix", "b").join(groups.withColumnRenamed("node", "b"), "b", "left")
    pairs = small.join(small.select("prefix", F.col("b").alias("a"), F.col("group").alias("other")), "prefix") \
        .where((F.col("a") < F.col("b")) & ~F.coalesce(F.col("group") == F.col("other"), F.lit(False)))
    return materialize(pairs.select("a", "b").distinct()), groups


def shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``shingles`` of each text whose keys are in ``nodes``."""
    return materialize(attach(texts, materialize(nodes.distinct()), KEYS, "inner").select(*KEYS, "text").mapInArrow(
        _sets, "rank long, text_key long, shingles array<long>").select(
        _node().alias("node"), F.array_distinct("shingles").alias("shingles")).dropDuplicates(["node"]))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with their ``similarity``, from their full sets of shingles."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    return pairs.join(one, "a").join(two, "b").select(
        "a", "b", (common / (F.size("one") + F.size("two") - common)).alias("similarity"))


def expected_recall(links: DataFrame, depth: int) -> float:
    """The share of all links that prefixes of this depth find, judged by those
    found: each stands for as many as are missed with its similarity."""
    chance = 1 - F.pow(1 - F.pow("similarity", F.lit(depth)), F.lit(TREES))
    found, likely = links.agg(F.count("*"), F.sum(1 / chance)).first()
    return found / likely if found else 1.0


def common_shingles(sets: list[np.ndarray], split: int) -> np.ndarray:
    """How many shingles each set before ``split`` shares with each other one,
    or each set with each if ``split`` is their number."""
    text = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    shingle = np.concatenate(sets)
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    owners = np.diff(starts, append=len(text))
    # Shingles that the same texts have share a column, which counts for all.
    _, first, weight = np.unique(np.add.reduceat(mix(text.astype(np.uint64) + np.uint64(1)), starts),
                                 return_index=True, return_counts=True)
    first, weight = first[owners[first] > 1], weight[owners[first] > 1].astype(np.float32)
    rest = slice(split, None) if split < len(sets) else slice(None)
    common = np.zeros((split, len(range(len(sets))[rest])), dtype=np.float32)
    for at in range(0, len(first), COLUMNS):
        some = first[at:at + COLUMNS]
        column = np.repeat(np.arange(len(some)), owners[some])
        entry = np.arange(len(column)) + np.repeat(starts[some] - np.cumsum(owners[some]) + owners[some], owners[some])
        has = np.zeros((len(sets), len(some)), dtype=np.float32)
        has[text[entry], column] = 1
        common += (has[:split] * weight[at:at + COLUMNS]) @ has[rest].T
    return common


def _link_blocks(block: pa.Table) -> pa.Table:
    """Links between two blocks of a group, or within one: for each text with
    any, the documents it is linked to and the first text of its class."""
    block = block.take(pa.array(np.argsort(block["part"].to_numpy(), kind="stable")))
    part = block["part"].to_numpy()
    sets = [np.asarray(one) for one in block["shingles"].to_numpy()]
    size = np.array([len(one) for one in sets])
    within = block["low"][0] == block["high"][0]
    split = len(part) if within else int((part == block["low"][0].as_py()).sum())
    linked = np.zeros((len(part), len(part)), dtype=bool)
    if 0 < split and (within or split < len(part)):
        rest = slice(0 if within else split, None)
        common = common_shingles(sets, split).astype(np.float64)
        linked[:split, rest] = common / (size[:split, None] + size[rest] - common) >= SIMILARITY
        linked |= linked.T
        np.fill_diagonal(linked, False)
    label = np.arange(len(part))
    while True:
        near = np.minimum(label, np.where(linked, label, len(part)).min(axis=1))
        near = near[near]
        if (near == label).all():
            break
        label = near
    some = np.flatnonzero(linked.any(axis=1))
    node = block["node"].combine_chunks()
    return pa.table({"a": node.take(pa.array(label[some])), "b": node.take(pa.array(some)),
                     "partners": pa.array((linked[some] @ block["n"].to_numpy()).astype(np.int64))})


def group_links(groups: DataFrame, sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compares all texts of each group.  ``partners`` is how many documents
    ``b`` is linked to in one pair of blocks, ``a`` a text of its class."""
    members = materialize(groups.join(sets, "node").join(sizes, "node"))
    blocks = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    part, other = F.col("part"), F.col("other")
    # Few groups need several blocks.  A join that shuffles by group would keep
    # all blocks of a group in one task.
    members = members.join(F.broadcast(materialize(blocks.where("blocks > 1"))), "group", "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return members.withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("group", F.least(part, other).alias("low"), F.greatest(part, other).alias("high"), "part", "node", "n", "shingles") \
        .groupBy("group", "low", "high").applyInArrow(
            _link_blocks, "a struct<rank: long, text_key: long>, b struct<rank: long, text_key: long>, partners long")


def linked_texts(texts: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` that connect each class of different texts, and the
    number of documents that each ``node`` is linked to.  ``sizes`` has the
    number ``n`` of documents with the text of each ``node``."""
    prefixes = materialize(texts.select(*KEYS, "text").mapInArrow(
        _prefixes, "rank long, text_key long, prefixes array<long>").dropDuplicates(KEYS))
    known = None
    for depth in DEPTHS:
        pairs, groups = candidates(prefixes, depth)
        new = pairs if known is None else materialize(pairs.join(known, ["a", "b"], "left_anti"))
        new = compared(new, shingle_sets(texts, new.select("a.*").union(new.select("b.*"))))
        known = materialize(new if known is None else new.union(known))
        links = known.where(F.col("similarity") >= SIMILARITY)
        if expected_recall(links, depth) >= RECALL:
            break
    # Pairs whose texts have come into one group are counted there.
    links = materialize(links.join(pairs, ["a", "b"], "left_semi").select("a", "b"))
    sets = shingle_sets(texts, groups.select("node.*"))
    grouped = materialize(group_links(groups, sets, sizes))
    partners = links.select("a", "b").union(links.select("b", "a")).join(sizes.withColumnRenamed("node", "b"), "b") \
        .select(F.col("a").alias("node"), F.col("n").alias("partners")).union(grouped.select("b", "partners")) \
        .groupBy("node").agg(F.sum("partners").alias("partners"))
    return links.union(grouped.where("a != b").select("a", "b")), partners


def _classes(docs: DataFrame) -> DataFrame:
    """Each row's keys and ``id``, the text that stands for its equals
    (``node``), the one that stands for its class (``label``) and its number
    of links."""
    rows = materialize(docs.select("id", *KEYS, F.sha2("text", 256).alias("digest")))
    equal = materialize(rows.groupBy("digest").agg(F.min(_node()).alias("node"), F.count("*").alias("n")))
    rows = rows.join(equal, "digest").drop("digest")
    later = materialize(rows.where("rank > node.rank").select(*KEYS).distinct())
    links, partners = linked_texts(attach(docs, later, KEYS, "left_anti"), equal.select("node", "n"))
    return rows.join(components(links), "node", "left").join(partners, "node", "left").select(
        "id", *KEYS, "node", F.coalesce("label", "node").alias("label"),
        (F.coalesce("partners", F.lit(0)) + F.col("n") - 1).alias("n_links"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` of every document.

    A class is what links connect; its id is its smallest document id, or null
    if no member has one.  ``n_links`` counts the documents found to be linked
    directly, equal texts included.  Null and blank texts have no shingles:
    they are only linked to equal texts.  Repeated rows are equal texts.
    Other columns are left out.
    """
    ship_package(docs.sparkSession)
    return _classes(keyed(docs, id_col, text_col)).select(
        F.col("id").alias(id_col), F.nullif("label.rank", F.lit(NO_ID)).alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, that with the smallest id, with all its
    columns."""
    ship_package(docs.sparkSession)
    plain = keyed(docs, id_col, text_col)
    chosen = materialize(_classes(plain).where(F.col("label") == _node()).groupBy(*KEYS).agg(F.count("*").alias("_rows")))
    own = {"rank": F.coalesce(id_col, F.lit(NO_ID)).cast("long"),
           "text_key": F.xxhash64(F.coalesce(text_col, F.lit("")))}
    kept = attach(docs.select(F.struct("*").alias("doc"), *[own[k].alias(k) for k in KEYS]), chosen, KEYS, "inner")
    repeated = kept.where("_rows > 1").dropDuplicates(KEYS)
    return kept.where("_rows = 1").unionByName(repeated).select("doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_corpus(spark, data_dir))
