"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to, for each
    node in the columns ``a`` and ``b``.

    In each round a node takes the smallest label around it, then that
    label's own label, so paths shorten by half or more.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("label").alias("near"))
        nearer = materialize(labels.join(around, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        jump = nearer.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = materialize(nearer.join(jump, "label").select("node", "old", F.least("label", "further").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
