"""Incremental listing digest with link state and an outbox.

For every completed run, only listings new since the same search's previous
completed run are digested, and one outbox message is written per run (the
fallback message when nothing is new).

State layout under ``state_dir`` (a folder every executor can reach):

- ``snapshots/batch=<b>/``: the valid card links of each run processed in
  batch ``b`` (the link state the next run compares against);
- ``outbox/batch=<b>/``: one message row per run of batch ``b``;
- ``commits/batch=<b>/``: the run ids batch ``b`` committed.

A batch writes its snapshots and outbox first and its commit rows last.
Readers only trust rows of committed (batch, run) pairs, so a batch that
dies half-way leaves nothing visible and is simply redone; a committed run
is never processed again, so replaying it changes nothing.  Missing state
reads as empty.  All pending runs of a batch are processed together as one
set-based Spark job; their order only matters through each run's previous
run, which the snapshots supply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans import listings as pl
from tablewise.session import materialize, new_output_dir
from tablewise.sources.tables import read_table
from tablewise.sources.state import read_committed, read_state_table

OUTBOX_COLUMNS = ["run_id", "search_id", "n_items", "subject", "body", "recipients"]


def process_runs(spark: SparkSession, runs: DataFrame, index_pages: DataFrame, detail_pages: DataFrame,
                 subscribers: DataFrame, state_dir: str, run_id: int | None = None,
                 closed: F.Column | None = None) -> DataFrame:
    """Process every completed run not yet committed (or only ``run_id``),
    write snapshots, outbox and commits, and return the whole committed
    outbox.

    ``closed`` tells which runs have all their pages.  The others wait, and so
    do all later runs of the same search, whose digests depend on them.
    """
    ok = pl.ok_runs(runs)
    commits = read_committed(spark, state_dir)
    pending = ok.join(commits.select("run_id"), on="run_id", how="left_anti")
    if closed is not None:
        place = F.struct("started_at", "run_id")
        barriers = pending.where(~F.coalesce(closed, F.lit(False))).groupBy("search_id").agg(F.min(place).alias("_barrier"))
        pending = pending.join(barriers, on="search_id", how="left") \
            .where(F.col("_barrier").isNull() | (place < F.col("_barrier"))).select(*ok.columns)
    if run_id is not None:
        pending = pending.where(F.col("run_id") == run_id)
    batch = _next_batch(commits)
    # Pin this batch's pending runs in the state folder so the set stays the
    # same while the batch writes (and commits) its tables.
    pending.write.mode("overwrite").parquet(f"{state_dir}/pending/batch={batch}")
    pending_runs = spark.read.parquet(f"{state_dir}/pending/batch={batch}")
    if not pending_runs.isEmpty():
        # Run ids grow with start time, so the pending runs' id range selects
        # the recent end of the page store; the filter reaches the Parquet
        # scan and older pages are never read or parsed.
        lo, hi = pending_runs.agg(F.min("run_id"), F.max("run_id")).first()
        in_range = F.col("run_id").between(lo, hi)
        all_cards = pl.run_cards(pl.cards_from_pages(index_pages.where(in_range)), ok)
        cards = all_cards.join(pending_runs.select("run_id"), on="run_id", how="left_semi")
        snaps = pl.snapshots(cards)
        snaps.write.mode("overwrite").parquet(f"{state_dir}/snapshots/batch={batch}")
        needed = pending_runs.where(F.col("prev_run_id").isNotNull()).select(F.col("prev_run_id").alias("run_id"))
        # Most predecessors are in the latest batches: only their numbers, one
        # per past batch at most, come to the driver to choose the folders.
        known = commits.join(needed, on="run_id", how="left_semi")
        batches = [row.batch for row in known.select("batch").distinct().collect()]
        earlier = read_state_table(spark, state_dir, "snapshots", known, snaps.schema, batches)
        previous = earlier.unionByName(
            spark.read.parquet(f"{state_dir}/snapshots/batch={batch}").select(*snaps.columns))
        # A predecessor that no batch has committed is read from its pages.
        unknown = materialize(needed.join(commits, on="run_id", how="left_anti")
                              .join(pending_runs, on="run_id", how="left_anti"))
        if not unknown.isEmpty():
            pages = index_pages.join(unknown, on="run_id", how="left_semi")
            previous = previous.unionByName(pl.snapshots(pl.run_cards(
                pl.cards_from_pages(pages), ok.join(unknown, on="run_id", how="left_semi"))).select(*snaps.columns))
        details = pl.details_from_pages(detail_pages.where(in_range))
        outbox = pl.new_listing_outbox(pending_runs, cards, details, previous, subscribers)
        outbox.select(*OUTBOX_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/outbox/batch={batch}")
        pending_runs.select("run_id").write.mode("overwrite").parquet(f"{state_dir}/commits/batch={batch}")
        commits = read_committed(spark, state_dir)
    schema = "run_id bigint, search_id bigint, n_items bigint, subject string, body string, recipients string"
    return read_state_table(spark, state_dir, "outbox", commits, schema).select(*OUTBOX_COLUMNS)


def _next_batch(commits: DataFrame) -> int:
    last = commits.agg(F.max("batch")).first()[0]
    return 0 if last is None else int(last) + 1


def run_new_listing_digest(spark: SparkSession, data_dir: str, state_dir: str,
                           run_id: int | None = None) -> DataFrame:
    """Job: run every pending completed run in order (or one named run)."""
    return process_runs(spark, read_table(spark, data_dir, "crawl_runs"),
                        read_table(spark, data_dir, "index_pages"),
                        read_table(spark, data_dir, "detail_pages"),
                        read_table(spark, data_dir, "subscribers"), state_dir, run_id)


def new_listing_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_new_listing_digest(spark, data_dir, new_output_dir(spark, "new_listing_state"))


# A digest is sent this long after its run finished; later pages miss it.
DIGEST_HOURS = 1


def run_late_followups(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write a follow-up message for each run whose digest missed new
    listings because pages arrived late.  Digests already written stay as they
    are."""
    runs, cards, details = pl.load_listing_inputs(spark, data_dir)
    pl.late_followups(runs, cards, details, read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "detail_pages"),
                      read_table(spark, data_dir, "subscribers"), DIGEST_HOURS).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def late_listing_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_late_followups(spark, data_dir, new_output_dir(spark, "late_listing_followup"))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search: runs by status, distinct and eligible links, and
    outbox messages with and without news."""
    all_runs = read_table(spark, data_dir, "crawl_runs")
    runs, cards, details = pl.load_listing_inputs(spark, data_dir)
    run_counts = all_runs.groupBy("search_id").agg(
        F.count_if(F.col("status") == "ok").alias("n_runs_ok"),
        F.count_if(F.col("status") == "failed").alias("n_runs_failed"))
    joined = pl.cards_with_details(cards, details).withColumn("_eligible", pl.is_eligible())
    links = joined.groupBy("search_id").agg(
        F.count_distinct("link").alias("n_links"),
        F.count_distinct(F.when(F.col("_eligible"), F.col("link"))).alias("n_eligible_links"))
    outbox = pl.new_listing_outbox(runs, cards, details, pl.snapshots(cards),
                                   read_table(spark, data_dir, "subscribers"))
    messages = outbox.groupBy("search_id").agg(
        F.count_if(F.col("n_items") > 0).alias("n_news_messages"),
        F.count_if(F.col("n_items") == 0).alias("n_fallback_messages"),
        F.sum("n_items").alias("n_new_items"))
    counts = ["n_runs_ok", "n_runs_failed", "n_links", "n_eligible_links", "n_news_messages",
              "n_fallback_messages", "n_new_items"]
    out = run_counts.join(links, on="search_id", how="left").join(messages, on="search_id", how="left")
    return out.select("search_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def digest_volume_per_subscriber(outbox: DataFrame, runs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per subscription: outbox messages of its search sent while it was
    active (subscribed at or before the run start, not yet unsubscribed),
    split into messages with and without news, and the listings received."""
    sent = outbox.join(runs.select("run_id", "started_at"), on="run_id", how="inner")
    subs = subscribers.select("subscriber_id", "search_id", F.lower(F.trim("address")).alias("address"),
                              "subscribed_at", "unsubscribed_at")
    received = subs.join(sent, on="search_id", how="inner").where(pl.is_subscribed())
    counts = received.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("n_items") > 0).alias("n_news_messages"),
        F.count_if(F.col("n_items") == 0).alias("n_fallback_messages"), F.sum("n_items").alias("n_items"))
    out = subs.select("subscriber_id", "search_id", "address").join(counts, on="subscriber_id", how="left")
    return out.select("subscriber_id", "search_id", "address",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("n_messages", "n_news_messages", "n_fallback_messages", "n_items")])


def subscriber_digest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incremental digests each subscription received, with and
    without news, over the whole period."""
    runs, cards, details = pl.load_listing_inputs(spark, data_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    outbox = pl.new_listing_outbox(runs, cards, details, pl.snapshots(cards), subscribers)
    return digest_volume_per_subscriber(outbox, runs, subscribers)
