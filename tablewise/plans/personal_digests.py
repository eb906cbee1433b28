"""Digests of new listings that suit each subscriber.

A listing suits a subscriber if its highest allowed age is not below the
subscriber's own age.  The queue place follows from the day since which the
subscriber has queued.  Both are data, one row of settings per subscriber.

The new listings of a run are gathered once, as its messages hold them anyway.
Each subscriber's message is then an expression over that list, so no row per
subscriber and listing is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import listings as lf
from tablewise.plans import listings as pl
from tablewise.sources.tables import read_table


def listings_per_run(cards: DataFrame, details: DataFrame, previous: DataFrame) -> DataFrame:
    """The new cards of each run whose detail page has all fields, as an array
    ``listings``.  ``dates`` are the queue dates, NULL where a token is none."""
    latest = pl.latest_detail_per_run(details).where(F.col("queue_tokens").isNotNull()).select(
        "run_id", F.col("url").alias("link"), "age_text", "max_age", "rent", "size",
        F.transform("queue_tokens", lf.parse_queue_date).alias("dates"))
    fields = ["age_text", "page_no", "card_pos", "page_id", "area", "max_age", "rent", "size", "link", "dates"]
    return pl.new_cards(cards, previous).join(latest, ["run_id", "link"]).groupBy("run_id").agg(
        F.collect_list(F.struct(*fields)).alias("listings"))


def suitable_lines(listings: Column, own_age: Column, queue_since: Column) -> Column:
    """The digest lines of the ``listings`` that suit one subscriber, in order
    of the subscriber's queue place."""
    def ranked(item: Column) -> Column:
        hit = lf.first_hit_position(item["dates"], queue_since)
        valid = (hit == 0) | F.get(item["dates"], hit.cast("int") - 1).isNotNull()
        rank = F.when(hit > 0, hit).otherwise(F.lit(lf.QUEUE_NO_HIT)).cast("int")
        line = lf.new_listing_line(item["area"], item["age_text"], rank, item["rent"], item["size"], item["link"])
        return F.when(valid & (item["max_age"] >= own_age), F.struct(
            rank.alias("rank"), *[item[name].alias(name) for name in ("age_text", "page_no", "card_pos", "page_id")], line.alias("line")))

    suitable = F.filter(F.transform(listings, ranked), lambda item: item.isNotNull())
    return F.transform(F.array_sort(suitable), lambda item: item["line"])


def personal_outbox(runs: DataFrame, cards: DataFrame, details: DataFrame, previous: DataFrame, subscribers: DataFrame,
                    settings: DataFrame) -> DataFrame:
    """One message per completed run and subscription active when it started.

    ``settings`` has ``own_age`` and ``queue_since`` of each ``subscriber_id``;
    where they are missing, those of the common digest hold.
    """
    own_age = F.coalesce("own_age", F.lit(lf.MIN_MAX_AGE))
    queue_since = F.coalesce("queue_since", F.to_date(F.lit(lf.QUEUE_CUTOFF)))
    receivers = runs.select("run_id", "search_id", "started_at").join(
        subscribers.join(settings, "subscriber_id", "left"), "search_id").where(pl.is_subscribed())
    messages = receivers.join(listings_per_run(cards, details, previous), "run_id", "left").select(
        "run_id", "subscriber_id", F.lower(F.trim("address")).alias("address"),
        F.coalesce(suitable_lines(F.col("listings"), own_age, queue_since), F.array().cast("array<string>")).alias("lines"))
    has_news = F.size("lines") > 0
    return messages.select(
        "run_id", "subscriber_id", "address", F.size("lines").cast("long").alias("n_items"),
        F.when(has_news, F.lit(lf.NEWS_SUBJECT)).otherwise(F.lit(lf.FALLBACK_SUBJECT)).alias("subject"),
        F.when(has_news, F.array_join("lines", "")).otherwise(F.lit(lf.FALLBACK_BODY)).alias("body"))


def run_personal_digests(spark: SparkSession, data_dir: str, settings: DataFrame, output_dir: str) -> DataFrame:
    """Job: write and return the personal messages of every completed run."""
    runs, cards, details = pl.load_listing_inputs(spark, data_dir)
    personal_outbox(runs, cards, details, pl.snapshots(cards), read_table(spark, data_dir, "subscribers"), settings) \
        .write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)
