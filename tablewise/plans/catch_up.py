"""Eligible listings that no digest ever announced.

A digest announces a listing only in the run in which its link is new.  If the
detail page failed just then, the listing is eligible in later runs but never
announced.  This job finds such listings and writes one message per search that
catches up on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import listings as lf
from tablewise.plans import listings as pl
from tablewise.session import materialize, new_output_dir
from tablewise.sources.tables import read_table


def link_history(cards: DataFrame, details: DataFrame) -> DataFrame:
    """One row per completed run and link that it lists: the run's ``place`` in
    time, whether the link ``is_new`` there, and why it misses the digest
    (``reject``, NULL if it is eligible)."""
    before = pl.snapshots(cards).select(F.col("run_id").alias("prev_run_id"), "link", F.lit(True).alias("_known"))
    shown = pl.cards_with_details(cards, details).select(
        "search_id", "link", "prev_run_id", F.struct("started_at", "run_id").alias("place"), pl.reject_reason().alias("reject"))
    return shown.distinct().join(before, ["prev_run_id", "link"], "left") \
        .select("search_id", "link", "place", "reject", F.col("_known").isNull().alias("is_new"))


def never_announced(history: DataFrame) -> DataFrame:
    """Links eligible in some run of a search but never while they were new,
    with the last run before that in which they were new and what was wrong."""
    eligible = F.col("reject").isNull()
    overlooked = history.groupBy("search_id", "link").agg(
        F.min(F.when(eligible, F.col("place"))).alias("first"), F.count_if(eligible).alias("n_eligible_runs"),
        F.bool_or(eligible & F.col("is_new")).alias("announced")).where(F.col("first").isNotNull() & ~F.col("announced"))
    missed = history.where("is_new").join(overlooked, ["search_id", "link"]).where(F.col("place") < F.col("first"))
    return missed.groupBy("search_id", "link").agg(
        F.first("first.run_id").alias("first_eligible_run_id"), F.first("n_eligible_runs").alias("n_eligible_runs"),
        F.max("place").getField("run_id").alias("missed_run_id"), F.max_by("reject", "place").alias("missed_reason"))


def catch_up_messages(missed: DataFrame, runs: DataFrame, cards: DataFrame, details: DataFrame,
                      subscribers: DataFrame) -> DataFrame:
    """One message per search with ``missed`` links, to those subscribed at its
    latest completed run.  Each listing appears as in the last run in which it
    was eligible."""
    latest_run = pl.latest_per_key(runs.select("search_id", "run_id", "started_at"), ["search_id"], ["started_at", "run_id"])
    listed = pl.cards_with_details(cards, details).where(pl.is_eligible()).join(missed.select("search_id", "link"), ["search_id", "link"])
    lines = pl.latest_per_key(listed, ["search_id", "link"], ["started_at", "run_id", "page_no", "card_pos", "page_id"]) \
        .withColumn("line", pl.news_line()).drop("run_id").join(latest_run.select("search_id", "run_id"), "search_id")
    return pl.ordered_body(lines).join(pl.active_recipients_from(latest_run, subscribers), "run_id").select(
        "search_id", "n_items", F.lit(lf.NEWS_SUBJECT).alias("subject"), "body", F.array_join("recipients", ", ").alias("recipients"))


def run_unannounced_listings(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write the listings that no digest announced and the messages that
    catch up on them; return the listings."""
    runs, cards, details = pl.load_listing_inputs(spark, data_dir)
    never_announced(materialize(link_history(cards, details))).write.mode("overwrite").parquet(f"{output_dir}/listings")
    missed = spark.read.parquet(f"{output_dir}/listings")
    catch_up_messages(missed, runs, cards, details, read_table(spark, data_dir, "subscribers")) \
        .write.mode("overwrite").parquet(f"{output_dir}/messages")
    return missed


def unannounced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_unannounced_listings(spark, data_dir, new_output_dir(spark, "unannounced_listings"))
