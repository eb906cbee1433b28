"""The tables of a text corpus, as stored under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import materialize
from tablewise.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """All rows of ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table))


# Up to this many values a table of findings is sent to every executor.
BROADCAST_VALUES = 8_000_000

# What tells texts apart: rows of one id may hold different texts.
KEYS = ["rank", "text_key"]
NO_ID = (1 << 63) - 1


def keyed(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """``id``, ``text``, the two keys and columns ``more`` of every row.  A
    null text is empty; a document without an id ranks after all others."""
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("rank"),
        F.coalesce(text_col, F.lit("")).alias("text"), *more).withColumn("text_key", F.xxhash64("text"))


def copied_texts(docs: DataFrame) -> DataFrame:
    """Keys of the texts that several rows share whole; ``later`` marks those
    of which a smaller id has a copy."""
    marked = materialize(docs.select(*KEYS, F.sha2("text", 256).alias("digest")))
    groups = marked.groupBy("digest").agg(F.count("*").alias("n"), F.min("rank").alias("first")).where("n > 1")
    return marked.join(groups, "digest").select(*KEYS, (F.col("first") < F.col("rank")).alias("later")).distinct()


def attach(docs: DataFrame, findings: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join whole texts with what was found about some of them.

    ``findings`` must be a written table, as it is counted first.  While its
    keys and list elements stay under a fixed number, it is broadcast and the
    texts stay where they are; beyond that both sides are shuffled.
    """
    lists = [F.size(name) for name, kind in findings.dtypes if kind.startswith("array")]
    values = F.sum(sum(lists, F.lit(len(keys))))
    small = (findings.agg(values.alias("n")).first().n or 0) <= BROADCAST_VALUES
    return docs.join(F.broadcast(findings) if small else findings, keys, how)
