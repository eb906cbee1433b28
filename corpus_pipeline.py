"""From raw documents to token ids for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables.  Its result is written and read again, so a
lost executor never costs more than the current stage.  All stages but the last
return the columns that they got, extra ones included, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import byte_bpe, mixing, ngram_join, quality, repeated_bytes, repeated_passages
from tablewise.llm.corpus import read_corpus
from tablewise.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that all quality rules accept.  Null and blank texts go; each
    of several repeated rows is judged alike."""
    return quality.quality_filter(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.
    Of repeated rows one stays; documents without an id come last."""
    return ngram_join.keep_one_of_each(docs)


def strip_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes that occur twice or more, each
    place of them included.  Repeated passages of 50 words can be shorter than
    that; of those the first document keeps its own.  Documents left blank go."""
    left = repeated_passages.without_repeated_passages(materialize(repeated_bytes.without_repeated_bytes(docs)))
    return left.where(F.col("text").rlike(mixing.WORD)).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.  Those without a
    source form one of their own."""
    return mixing.take_copies(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with digests that prove the way back.  A null
    text has no ids; repeated rows and null ids stay."""
    return byte_bpe.token_digests(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", strip_repeated_strings),
    ("source mix", mix_to_targets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
