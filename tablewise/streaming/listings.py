"""Structured Streaming jobs of the listing monitor.

Sources are folders the crawler drops Parquet files into; each table's
files, or folders of files, match ``<name>*.parquet``.  Every job keeps its progress in a
checkpoint under ``state_dir`` (a folder all executors can reach), so a stop
at any point followed by a restart neither loses nor repeats input.

- ``run_card_counts``: pages and cards per run, counting late pages into
  their own run and each page once.
- ``run_latest_details``: a url-keyed table of each listing's newest
  extracted details, merged batch by batch.
- ``run_new_listing_stream``: the incremental digest over arriving runs and
  pages; a run is processed once its pages can no longer arrive.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.html import cards_of, few_pages
from tablewise.plans import listings as pl
from tablewise.plans.new_listings import process_runs
from tablewise.session import new_output_dir
from tablewise.shipping import ship_package
from tablewise.sources.state import read_if_present
from tablewise.sources.tables import SCHEMAS

# How late a page may arrive after its run finished.
PAGE_LATENESS_HOURS = 72
# A run whose finish time was not recorded has ended this long after its start.
LONGEST_RUN_HOURS = 24


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``source_dir`` with its
    declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- card counts

PAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("n_cards", T.LongType()), T.StructField("n_valid_cards", T.LongType()),
])


def _page_counts(batches):
    for part in few_pages(batches):
        cards = [cards_of(html) for html in part.column("html").to_pylist()]
        valid = [sum(1 for _, area, href in page if area is not None and href is not None) for page in cards]
        yield pa.record_batch([part.column("run_id"), part.column("page_id"), pa.array(map(len, cards), pa.int64()), pa.array(valid, pa.int64())],
                              names=PAGE_COUNT_SCHEMA.fieldNames())


def card_counts_per_page(pages: DataFrame) -> DataFrame:
    """(run_id, page_id, n_cards, n_valid_cards), one row per page row."""
    return pages.select("run_id", "page_id", "html").mapInArrow(_page_counts, PAGE_COUNT_SCHEMA)


def run_card_counts(spark: SparkSession, source_dir: str, state_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Count pages and cards per run over all index-page files that have
    arrived; returns the current counts table.

    Repeated deliveries are dropped by page id (streaming state), counts are
    kept per run in the aggregation state, and each micro-batch rewrites the
    small per-run result table.
    """
    ship_package(spark)
    pages = read_stream(spark, source_dir, "index_pages", max_files).dropDuplicates(["page_id"])
    counts = card_counts_per_page(pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n_cards").alias("n_cards"),
        F.sum("n_valid_cards").alias("n_valid_cards"))
    out = f"{state_dir}/card_counts"

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{state_dir}/_checkpoints/card_counts")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return spark.read.parquet(out).select("run_id", "n_pages", "n_cards", "n_valid_cards")


def card_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_card_counts(spark, data_dir, new_output_dir(spark, "card_count_stream"))


# ---------------------------------------------------------------- latest details

LATEST_COLUMNS = ["url", "fetch_id", "fetched_at", "max_age", "rent", "size", "queue_rank", "reason"]


def merge_latest_details(spark: SparkSession, table_dir: str, fetches: DataFrame, version: int) -> None:
    """Upsert a batch of detail fetches into the url-keyed table.

    The table is versioned: version ``v`` holds the full merged state and
    becomes visible when its ``_committed`` marker folder is written, so a
    replayed batch rebuilds the same version.  The newest fetch per url wins
    by (fetched_at, fetch_id), whatever the arrival order, and the fetch ids
    seen per url are counted once each (keys of uncommitted versions are
    ignored on read).
    """
    details = pl.details_from_pages(fetches).select(*LATEST_COLUMNS)
    previous = latest_committed_version(spark, table_dir, below=version)
    if previous is None:
        merged_rows = details
    else:
        merged_rows = spark.read.parquet(f"{table_dir}/v={previous}/rows").select(*LATEST_COLUMNS) \
            .unionByName(details)
    newest = pl.latest_per_key(merged_rows, ["url"], ["fetched_at", "fetch_id"])
    newest.write.mode("overwrite").parquet(f"{table_dir}/v={version}/rows")
    # Fetch keys are append-only: each version stores only its batch's keys.
    # A successful fetch counts even if its page was not stored.
    fetches.where(F.col("http_status") == 200).select("url", "fetch_id").distinct().write.mode("overwrite").parquet(f"{table_dir}/keys/v={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("overwrite").parquet(
        f"{table_dir}/v={version}/_committed")


def latest_committed_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    marks = read_if_present(spark, f"{table_dir}/v=*/_committed")
    if marks is None:
        return None
    versions = [r.version for r in marks.select("version").collect() if below is None or r.version < below]
    return max(versions) if versions else None


def read_latest_details(spark: SparkSession, table_dir: str) -> DataFrame:
    version = latest_committed_version(spark, table_dir)
    if version is None:
        schema = "url string, fetch_id bigint, fetched_at timestamp, max_age int, rent string, size string, " \
                 "queue_rank int, reason string, n_fetches bigint"
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(f"{table_dir}/v={version}/rows")
    keys = spark.read.option("basePath", f"{table_dir}/keys").parquet(f"{table_dir}/keys/v=*")
    counts = keys.where(F.col("v") <= version).select("url", "fetch_id").distinct().groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"))
    return rows.join(counts, on="url", how="inner").select(*LATEST_COLUMNS, "n_fetches")


def run_latest_details(spark: SparkSession, source_dir: str, state_dir: str,
                       max_files: int | None = None) -> DataFrame:
    """Merge every arrived detail-page file into the latest-details table."""
    ship_package(spark)
    table_dir = f"{state_dir}/latest_details"
    fetches = read_stream(spark, source_dir, "detail_pages", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_details(spark, table_dir, batch, int(batch_id))

    query = (fetches.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_dir}/_checkpoints/latest_details")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return read_latest_details(spark, table_dir)


def latest_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_latest_details(spark, data_dir, new_output_dir(spark, "latest_listing_details"))


# ---------------------------------------------------------------- incremental digest

def _land(spark: SparkSession, source_dir: str, state_dir: str, name: str, key: str,
          max_files: int | None) -> None:
    """Append newly arrived rows of ``name`` to its landed copy, each key
    once (exactly-once file sink with a checkpoint)."""
    stream = read_stream(spark, source_dir, name, max_files).dropDuplicates([key])
    query = (stream.writeStream.format("parquet").option("path", f"{state_dir}/landed/{name}")
             .option("checkpointLocation", f"{state_dir}/_checkpoints/land_{name}")
             .trigger(availableNow=True).start())
    _run_to_end(query)


def _landed(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    found = read_if_present(spark, f"{state_dir}/landed/{name}", schema=SCHEMAS[name])
    return spark.createDataFrame([], SCHEMAS[name]) if found is None else found


def run_new_listing_stream(spark: SparkSession, source_dir: str, state_dir: str,
                           input_complete: bool = False, max_files: int | None = None) -> DataFrame:
    """Land arrived runs and pages, then digest every closed run in order
    and return the committed outbox.

    A completed run is closed when its pages can no longer arrive: both
    page sources have seen an ingestion more than the lateness bound after
    the run finished, or the input is known to be complete.  Late pages
    therefore always count in their own run.  The runs of a search are
    processed in order, each after its predecessor.  They go through the same
    commit protocol as the batch job, so restarts never skip or repeat a run.
    """
    ship_package(spark)
    for name, key in (("crawl_runs", "run_id"), ("index_pages", "page_id"), ("detail_pages", "fetch_id")):
        _land(spark, source_dir, state_dir, name, key, max_files)
    runs = _landed(spark, state_dir, "crawl_runs")
    pages = _landed(spark, state_dir, "index_pages")
    details = _landed(spark, state_dir, "detail_pages")
    closed = None
    if not input_complete:
        # Like a multi-source watermark: the slower of the two page sources
        # decides how far arrival has progressed.
        arrived = [source.agg(F.unix_micros(F.max("ingested_at"))).first()[0] for source in (pages, details)]
        ended = F.coalesce(F.col("finished_at"), F.col("started_at") + F.expr(f"INTERVAL {LONGEST_RUN_HOURS} HOURS"))
        closed = ended + F.expr(f"INTERVAL {PAGE_LATENESS_HOURS} HOURS") <= F.timestamp_micros(F.lit(min(a or 0 for a in arrived)))
    # Subscriptions are reference data: the current table, not a stream.
    subscribers = spark.read.schema(SCHEMAS["subscribers"]).parquet(f"{source_dir.rstrip('/')}/subscribers*.parquet")
    return process_runs(spark, runs, pages, details, subscribers, state_dir, closed=closed)


def new_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_new_listing_stream(spark, data_dir, new_output_dir(spark, "new_listing_stream"),
                                  input_complete=True)
