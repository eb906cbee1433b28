"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  The rates at which documents are
taken are those nearest to even rates, in relative entropy over all words,
that meet the targets.  They are exponential tilts of even rates, one
multiplier per source, which Newton steps on the convex dual problem find.
Rates then become whole copies of documents.

Only SQL functions run here.  Documents are first counted by source, size and
a hash piece; targets, multipliers and rounding all work on those counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.corpus import read_corpus
from tablewise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
PIECES = 64
TOLERANCE = 1e-9
CORRECTIONS = 6
SOURCE = ["has_source", "source_name"]


def with_sizes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size``, the number of words of each text; 0 if it is null."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``, from 0, by name in code-point order, without a source
    last.  Names are cut into ranges, so no task ranks them all."""
    order = [F.col("has_source").desc(), F.col("source_name")]
    ranged = materialize(sources.repartitionByRange(*order).withColumn("piece", F.spark_partition_id()))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("piece").count().select("piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("o"))
    place = F.row_number().over(Window.partitionBy("piece").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(offsets, "piece").withColumn("place", F.col("place") + F.col("o")) \
        .drop("piece", "o")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows of sources with their ``source_size``.

    Sources weigh 1, 2, 3, 1, 2, 3 and so on in name order and share the sum
    of all sizes.  A target stops at three times the source's size; the
    others share what that leaves by weight, until no target is above.
    """
    sources = materialize(_numbered(sources).withColumn("weight", F.col("place") % 3 + 1))
    most = MOST_COPIES * F.col("source_size")
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        free = F.col("weight") * F.lit(level) < most
        held, weight = sources.agg(F.sum(F.when(~free, most)), F.sum(F.when(free, F.col("weight")))).first()
        following = (total - (held or 0)) / weight if weight else level
        if following <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))
        level = following


def tilted_rates(sources: DataFrame) -> DataFrame:
    """Add ``rate``, the copies to take of each document of a source.

    The dual is log(sum of size * exp(tilt)) - sum of share * tilt.  A Newton
    step moves each tilt by the relative gap between the share wanted and the
    share reached.
    """
    sources = sources.where("target > 0").withColumn("tilt", F.lit(0.0))
    goal = sources.agg(F.sum("target")).first()[0]
    while goal:
        sources = materialize(sources)
        mass = F.col("source_size") * F.exp("tilt")
        scale = goal / sources.agg(F.sum(mass)).first()[0]
        gap = F.col("target") / (mass * scale) - 1
        if sources.agg(F.max(F.abs(gap))).first()[0] < TOLERANCE:
            return sources.withColumn("rate", F.exp(F.col("tilt") + math.log(scale)))
        sources = sources.withColumn("tilt", F.col("tilt") + gap)
    return sources.withColumn("rate", F.lit(0.0))


def _whole_copies(classes: DataFrame) -> DataFrame:
    """Add ``copies``, taken in all from the ``n`` documents of a class.

    Expected copies are rounded along falling sizes, so errors cancel.  What
    a source still lacks or has too much is then made up with documents that
    fit the gap, largest first, a few times over.
    """
    falling = Window.partitionBy(*SOURCE).orderBy(F.col("size").desc())
    upto = falling.rowsBetween(Window.unboundedPreceding, 0)
    before = falling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*SOURCE)

    def floor_of(total: Column) -> Column:
        return F.floor(F.round(total, 6) + 0.5)

    expected = F.col("n") * F.col("rate")
    classes = classes.withColumn("copies", F.least(
        MOST_COPIES * F.col("n"), floor_of(F.sum(expected).over(upto))
        - floor_of(F.coalesce(F.sum(expected).over(before), F.lit(0.0)))))
    for _ in range(CORRECTIONS):
        classes = classes.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole))
        room = F.when(F.col("size") > F.abs("gap"), 0).when(F.col("gap") > 0, MOST_COPIES * F.col("n") - F.col("copies")) \
            .otherwise(F.col("copies"))
        classes = classes.withColumn("room", room)
        classes = classes.withColumn("left", F.abs("gap") - F.coalesce(
            F.sum(F.col("room") * F.col("size")).over(before), F.lit(0)))
        change = F.greatest(F.lit(0), F.least("room", F.floor(F.col("left") / F.col("size"))))
        classes = classes.withColumn("copies", (F.col("copies") + F.signum("gap") * change).cast("long"))
    return classes.drop("gap", "room", "left")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents that have a
    ``size``.

    ``copies`` is from 0 to 3.  Documents without a source form one of their
    own, the last.  Empty documents are not taken.  Reruns choose the same
    documents, as hashes of the id decide; repeated rows count one by one.
    Columns of these names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumns({
        "has_source": F.col(source_col).isNotNull(), "source_name": F.coalesce(source_col, F.lit("")),
        "draw": F.xxhash64(id_col)}).withColumn("piece", F.pmod("draw", F.lit(PIECES)))
    pieces = materialize(docs.groupBy(*SOURCE, "size", "piece").agg(F.count("*").alias("n")))
    classes = materialize(pieces.groupBy(*SOURCE, "size").agg(F.sum("n").alias("n")))
    sources = materialize(source_targets(
        classes.groupBy(*SOURCE).agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))))
    rates = tilted_rates(sources).select(*SOURCE, "rate")
    planned = classes.where("size > 0").join(sources.join(rates, SOURCE), SOURCE)
    copies = _whole_copies(planned).select(*SOURCE, "size", F.col("n").alias("class_n"), "copies")

    # Documents of a class take turns, piece by piece.
    earlier = Window.partitionBy(*SOURCE, "size").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    plan = materialize(pieces.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                       .join(copies, [*SOURCE, "size"]).drop("n"))
    turn = F.row_number().over(Window.partitionBy(*SOURCE, "size", "piece").orderBy("draw", id_col))
    extra = (F.col("turn") + F.col("earlier") <= F.col("copies") % F.col("class_n")).cast("long")
    taken = docs.withColumn("turn", turn).join(plan, [*SOURCE, "size", "piece"], "left") \
        .withColumn("copies", F.coalesce(F.floor(F.col("copies") / F.col("class_n")) + extra, F.lit(0)))
    return taken.join(sources.select(*SOURCE, "source_size", "target"), SOURCE) \
        .drop(*SOURCE, "draw", "piece", "turn", "earlier", "class_n")


def take_copies(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, with
    all their columns, whatever their names."""
    own = docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text")
    mixed = mix_sources(with_sizes(own).drop("text"))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))) \
        .select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    sizes = materialize(with_sizes(read_corpus(spark, data_dir)).select("doc_id", "source", "size"))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
