"""Listing monitor: cards, details, digests and crawl health from stored pages.

The crawler stores raw index pages (cards of one saved search, per run) and
detail pages (one fetch of one listing).  These jobs turn them into listing
records, rank eligible listings, render digests and report on the crawl.

Raw HTML is never shuffled: every stored page is parsed once, map-side, and
only the small extracted records are deduplicated, joined and grouped.
Repeated deliveries of a page (same ``page_id`` / ``fetch_id``) are copies,
so they are collapsed on the extracted records.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tablewise.functions import listings as lf
from tablewise.operators.html import extract_cards, extract_detail_texts
from tablewise.operators.ordering import previous_in_order
from tablewise.operators.summaries import medians_wide
from tablewise.session import materialize, new_output_dir
from tablewise.shipping import ship_package
from tablewise.sources.tables import read_table

CARD_COLUMNS = ["run_id", "page_id", "page_no", "card_pos", "area", "href", "link"]
DETAIL_COLUMNS = ["fetch_id", "run_id", "url", "age_text", "max_age", "rent", "size",
                  "queue_tokens", "queue_rank", "reason"]


# ---------------------------------------------------------------- extraction

def cards_from_pages(index_pages: DataFrame) -> DataFrame:
    """Listing cards of stored index pages, one row per card in page order.

    ``link`` is the absolute link, NULL for an invalid card (no area or no
    anchor).  Repeated deliveries of a page count once.
    """
    ship_package(index_pages.sparkSession)
    cards = extract_cards(index_pages).dropDuplicates(["page_id", "card_pos"])
    link = F.when(F.col("area").isNotNull() & F.col("href").isNotNull(), lf.absolute_link(F.col("href")))
    return materialize(cards.withColumn("link", link).select(*CARD_COLUMNS))


def details_from_pages(detail_pages: DataFrame) -> DataFrame:
    """Listing fields of every distinct status-200 fetch with a stored page."""
    ship_package(detail_pages.sparkSession)
    ok = detail_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    meta = ["fetch_id", "run_id", "url", "fetched_at"]
    fields = lf.detail_fields(F.col("article"), F.col("inner"), F.col("box"))
    return materialize(extract_detail_texts(ok.select(*meta, "html"))
                       .select(*meta, *[c.alias(n) for n, c in fields.items()]).dropDuplicates(["fetch_id"]))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards_from_pages(read_table(spark, data_dir, "index_pages"))


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_from_pages(read_table(spark, data_dir, "detail_pages")).select(*DETAIL_COLUMNS)


# ---------------------------------------------------------------- runs and cards

def ok_runs(crawl_runs: DataFrame) -> DataFrame:
    """Completed runs with the previous completed run of the same search
    (by start time, then run id).  The order is split into time ranges, so
    a search with a large share of all runs is not sorted in one task."""
    ok = crawl_runs.where(F.col("status") == "ok")
    return previous_in_order(ok, ["search_id"], "started_at", "run_id", "run_id", "prev_run_id")


def run_cards(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid cards of completed runs, with their search and previous run."""
    valid = cards.where(F.col("link").isNotNull())
    return valid.join(runs.select("run_id", "search_id", "started_at", "prev_run_id"), on="run_id", how="inner")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key.  An aggregate, so
    repeated rows of a hot key combine map-side."""
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("_d"))
    return picked.select("_d.*")


def latest_detail_per_run(details: DataFrame) -> DataFrame:
    """Per (run_id, url): the status-200 fetch with the latest fetched_at,
    then the largest fetch_id."""
    return latest_per_key(details, ["run_id", "url"], ["fetched_at", "fetch_id"])


def cards_with_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Each valid card of a completed run beside its run's latest detail of
    the same link (NULL detail columns when the run fetched none)."""
    latest = latest_detail_per_run(details).withColumnRenamed("url", "link") \
        .select("run_id", "link", "fetch_id", "age_text", "max_age", "rent", "size", "queue_rank", "reason")
    return cards.join(latest, on=["run_id", "link"], how="left")


def is_eligible() -> F.Column:
    return (F.col("fetch_id").isNotNull() & F.col("reason").isNull()
            & (F.col("max_age") >= lf.MIN_MAX_AGE))


def ordered_body(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Concatenate each run's lines in queue-rank, age-text, page and card
    order.  A run's digest is one message, so its lines are gathered into
    one value by design."""
    entry = F.struct("queue_rank", "age_text", "page_no", "card_pos", "page_id", line_col)
    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e[line_col]), "").alias("body"))


def load_listing_inputs(spark: SparkSession, data_dir: str, first_run: int | None = None,
                        last_run: int | None = None):
    """Completed runs, their valid cards and the extracted details.  An
    optional run-id range is applied to the raw tables, so the filter
    reaches the Parquet scans and pages outside it are never parsed."""
    cond = F.lit(True)
    if first_run is not None:
        cond = cond & (F.col("run_id") >= first_run)
    if last_run is not None:
        cond = cond & (F.col("run_id") <= last_run)
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs")).where(cond)
    cards = run_cards(cards_from_pages(read_table(spark, data_dir, "index_pages").where(cond)), runs)
    details = details_from_pages(read_table(spark, data_dir, "detail_pages").where(cond))
    return runs, cards, details


def listing_digest_from(runs: DataFrame, cards: DataFrame, details: DataFrame) -> DataFrame:
    joined = cards_with_details(cards, details).where(is_eligible())
    lines = joined.withColumn("line", lf.digest_line(F.col("area"), F.col("age_text"), F.col("queue_rank"),
                                                     F.col("rent"), F.col("size"), F.col("link")))
    bodies = ordered_body(lines)
    return runs.select("run_id", "search_id").join(bodies, on="run_id", how="left").select(
        "run_id", "search_id", F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"))


def run_listing_digest(spark: SparkSession, data_dir: str, output_dir: str,
                       first_run: int | None = None, last_run: int | None = None) -> DataFrame:
    """Job: digest every completed run with ``first_run <= run_id <= last_run``
    and write one row per run to ``output_dir``."""
    runs, cards, details = load_listing_inputs(spark, data_dir, first_run, last_run)
    listing_digest_from(runs, cards, details).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def listing_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_listing_digest(spark, data_dir, new_output_dir(spark, "listing_digest"))


def reject_reason() -> F.Column:
    """Why a card beside its detail misses the digest; NULL if it is eligible."""
    return (F.when(F.col("fetch_id").isNull(), F.lit("no_detail"))
            .when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("max_age") < lf.MIN_MAX_AGE, F.lit("ineligible")))


def listing_rejects_from(cards: DataFrame, details: DataFrame) -> DataFrame:
    joined = cards_with_details(cards, details)
    return joined.withColumn("reject", reject_reason()).where(F.col("reject").isNotNull()).select(
        "run_id", "page_no", "card_pos", "link", F.col("reject").alias("reason"))


def run_listing_rejects(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write the quarantine table of valid cards that miss the digest."""
    _runs, cards, details = load_listing_inputs(spark, data_dir)
    listing_rejects_from(cards, details).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_listing_rejects(spark, data_dir, new_output_dir(spark, "listing_rejects"))


# ---------------------------------------------------------------- new since previous

def snapshots(cards: DataFrame) -> DataFrame:
    """Each completed run's set of valid card links."""
    return cards.select("run_id", "search_id", "link").distinct()


def new_cards(cards: DataFrame, previous: DataFrame) -> DataFrame:
    """Cards whose link is absent from the previous completed run's
    snapshot (every copy kept; a link that left and returned is new)."""
    prev = previous.select(F.col("run_id").alias("prev_run_id"), "link")
    return cards.join(prev, on=["prev_run_id", "link"], how="left_anti")


def new_links_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs"))
    cards = run_cards(cards_from_pages(read_table(spark, data_dir, "index_pages")), runs)
    fresh = new_cards(cards, snapshots(cards))
    return fresh.groupBy("run_id", "search_id", "link").agg(F.count(F.lit(1)).alias("n_cards"))


def is_subscribed() -> F.Column:
    """Whether a subscription is active when the run beside it starts."""
    return (F.col("subscribed_at") <= F.col("started_at")) \
        & (F.col("unsubscribed_at").isNull() | (F.col("unsubscribed_at") > F.col("started_at")))


def active_recipients_from(runs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per completed run: trimmed, lower-cased, distinct, sorted addresses of
    the search's subscriptions active when the run started."""
    subs = subscribers.select("search_id", F.lower(F.trim("address")).alias("address"),
                              "subscribed_at", "unsubscribed_at")
    r = runs.select("run_id", "search_id", "started_at")
    active = r.join(subs, on="search_id", how="inner").where(is_subscribed())
    lists = active.groupBy("run_id").agg(F.array_sort(F.collect_set("address")).alias("recipients"))
    return r.join(lists, on="run_id", how="left").select(
        "run_id", "search_id",
        F.coalesce(F.col("recipients"), F.array().cast("array<string>")).alias("recipients"))


def active_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs"))
    rec = active_recipients_from(runs, read_table(spark, data_dir, "subscribers"))
    return rec.withColumn("n_recipients", F.size("recipients").cast("int"))


def news_line() -> F.Column:
    """The line of a card beside its detail in a digest of new listings."""
    return lf.new_listing_line(F.col("area"), F.col("age_text"), F.col("queue_rank"), F.col("rent"), F.col("size"), F.col("link"))


def new_listing_items(cards: DataFrame, details: DataFrame, previous: DataFrame) -> DataFrame:
    """The eligible new cards, each with its ``line`` of the digest."""
    return cards_with_details(new_cards(cards, previous), details).where(is_eligible()).withColumn("line", news_line())


def new_listing_outbox(runs: DataFrame, cards: DataFrame, details: DataFrame, previous: DataFrame,
                       subscribers: DataFrame) -> DataFrame:
    """One outbox message per completed run in ``runs``: the digest of its
    new cards, or the fallback message when nothing is new."""
    bodies = ordered_body(new_listing_items(cards, details, previous))
    rec = active_recipients_from(runs, subscribers).select(
        "run_id", F.array_join("recipients", ", ").alias("recipients"))
    has_news = F.col("n_items") > 0
    return runs.select("run_id", "search_id").join(bodies, on="run_id", how="left") \
        .join(rec, on="run_id", how="left").select(
            "run_id", "search_id", F.coalesce(F.col("n_items"), F.lit(0)).cast("long").alias("n_items"),
            F.when(has_news, F.lit(lf.NEWS_SUBJECT)).otherwise(F.lit(lf.FALLBACK_SUBJECT)).alias("subject"),
            F.when(has_news, F.col("body")).otherwise(F.lit(lf.FALLBACK_BODY)).alias("body"),
            F.coalesce(F.col("recipients"), F.lit("")).alias("recipients"))


def late_followups(runs: DataFrame, cards: DataFrame, details: DataFrame, index_pages: DataFrame, detail_pages: DataFrame,
                   subscribers: DataFrame, hours: int) -> DataFrame:
    """One message per completed run with the new listings that its digest
    would have lacked when it was sent, ``hours`` after the run finished.

    A listing was missing if the page with its card arrived later, or if the
    run's latest detail page of it by then was not eligible or there was none.
    Runs without a finish time have no late pages.
    """
    deadline = F.col("finished_at") + F.expr(f"INTERVAL {hours} HOURS")

    def late(pages: DataFrame, key: str) -> DataFrame:
        """Keys of the pages none of whose deliveries came in time."""
        first = pages.groupBy(key, "run_id").agg(F.min("ingested_at").alias("arrived"))
        return first.join(runs.select("run_id", "finished_at"), "run_id").where(F.col("arrived") > deadline).select(key)

    items = new_listing_items(cards, details, snapshots(cards))
    in_time = latest_detail_per_run(details.join(late(detail_pages, "fetch_id"), "fetch_id", "left_anti")) \
        .where(is_eligible()).select("run_id", F.col("url").alias("link"), F.lit(True).alias("_known"))
    missed = items.join(late(index_pages, "page_id").withColumn("_late", F.lit(True)), "page_id", "left") \
        .join(in_time, ["run_id", "link"], "left").where(F.col("_late").isNotNull() | F.col("_known").isNull())
    recipients = active_recipients_from(runs, subscribers)
    return ordered_body(missed).join(recipients, "run_id").select(
        "run_id", "search_id", "n_items", "body", F.array_join("recipients", ", ").alias("recipients"))


# ---------------------------------------------------------------- monitoring

def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages delivered more than once, with whether the copies are identical."""
    out = None
    for table, key in (("index_pages", "page_id"), ("detail_pages", "fetch_id")):
        df = read_table(spark, data_dir, table)
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns if c != key])).alias("_versions"))
        part = per_key.where(F.col("n_copies") > 1).select(
            F.lit(table).alias("table_name"), F.col(key).alias("page_key"), "n_copies",
            (F.col("_versions") == 1).alias("identical"))
        out = part if out is None else out.unionByName(part)
    return out


def run_page_store_dedup(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write each page table with one row per page key, and return the
    keys that were delivered more than once."""
    for table, key in (("index_pages", "page_id"), ("detail_pages", "fetch_id")):
        read_table(spark, data_dir, table).dropDuplicates([key]).write.mode("overwrite") \
            .parquet(f"{output_dir}/{table}")
    return duplicate_pages(spark, data_dir)


def page_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_page_store_dedup(spark, data_dir, new_output_dir(spark, "page_store_dedup"))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: pages, late pages, cards, detail coverage, fetch errors
    and eligible cards."""
    all_runs = read_table(spark, data_dir, "crawl_runs")
    pages = read_table(spark, data_dir, "index_pages")
    detail_pages = read_table(spark, data_dir, "detail_pages")

    page_meta = pages.select("page_id", "run_id", "ingested_at").dropDuplicates(["page_id"]) \
        .join(all_runs.select("run_id", "finished_at"), on="run_id", how="left")
    page_counts = page_meta.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("finished_at").isNotNull() & (F.col("ingested_at") > F.col("finished_at")))
        .alias("n_late_pages"))
    cards = cards_from_pages(pages)
    card_counts = cards.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_cards"), F.count("link").alias("n_valid_cards"))
    fetch_meta = detail_pages.select("fetch_id", "run_id", "url", "http_status", F.col("html").isNotNull().alias("_has")) \
        .dropDuplicates(["fetch_id"])
    errors = fetch_meta.where(F.col("http_status") != 200).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetch_errors"))
    fetched = fetch_meta.where(F.col("http_status") == 200).select("run_id", F.col("url").alias("link")).distinct() \
        .withColumn("_fetched", F.lit(True))
    valid = cards.where(F.col("link").isNotNull())
    covered = valid.join(fetched, on=["run_id", "link"], how="inner").groupBy("run_id") \
        .agg(F.count(F.lit(1)).alias("n_detail_ok"))
    runs = ok_runs(all_runs)
    details = details_from_pages(detail_pages)
    eligible = cards_with_details(run_cards(cards, runs), details).where(is_eligible()) \
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_eligible"))
    out = all_runs.select("run_id", "search_id", "status")
    for part in (page_counts, card_counts, covered, errors, eligible):
        out = out.join(part, on="run_id", how="left")
    counts = ["n_pages", "n_late_pages", "n_cards", "n_valid_cards", "n_detail_ok", "n_fetch_errors", "n_eligible"]
    return out.select("run_id", "search_id", "status",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (search, link): first and last completed run listing it, how many
    runs listed it and how many times it was new."""
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs"))
    cards = run_cards(cards_from_pages(read_table(spark, data_dir, "index_pages")), runs)
    shown = cards.select("run_id", "search_id", "link", "started_at", "prev_run_id").distinct()
    prev = snapshots(cards).select(F.col("run_id").alias("prev_run_id"), "link").withColumn("_seen", F.lit(True))
    flagged = shown.join(prev, on=["prev_run_id", "link"], how="left")
    return flagged.groupBy("search_id", "link").agg(
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("_seen").isNull()).alias("n_times_new"))


def area_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, cards, details = load_listing_inputs(spark, data_dir)
    joined = cards_with_details(cards, details).withColumn("_eligible", is_eligible())
    keyed = joined.withColumn("area_key", area_key(F.col("area")))
    return keyed.groupBy("area_key").agg(
        F.count_distinct("link").alias("n_links"),
        F.count_distinct(F.when(F.col("_eligible"), F.col("link"))).alias("n_eligible_links"))


def area_rents(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Rent level per area from the latest stored page of each listing shown
    there.  A listing shown under two areas counts in both; rents and sizes are
    whole numbers of any width, and other entries count as missing."""
    shown = cards.select(area_key(F.col("area")).alias("area_key"), "link").distinct()
    stored = detail_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    facts = extract_detail_texts(stored.select("fetch_id", "url", "fetched_at", "html")).select(
        "fetch_id", "url", "fetched_at", lf.number_between(F.col("inner"), lf.RENT_LABEL, lf.RENT_UNIT).alias("rent"),
        lf.number_between(F.col("inner"), lf.SIZE_LABEL, lf.SIZE_UNIT).alias("size"))
    latest = latest_per_key(facts, ["url"], ["fetched_at", "fetch_id"]).select(F.col("url").alias("link"), "rent", "size")
    listings = materialize(shown.join(latest, "link", "left").withColumn(
        "per_sqm", F.when(F.col("size") > 0, F.col("rent") / F.col("size"))))
    counts = listings.groupBy("area_key").agg(F.count("*").alias("n_listings"), F.count("rent").alias("n_priced"))
    medians = medians_wide(listings, ["area_key"], {"rent": "median_rent", "size": "median_size", "per_sqm": "median_rent_per_sqm"})
    return counts.join(medians, "area_key", "left").select(
        "area_key", "n_listings", "n_priced", "median_rent", "median_size", "median_rent_per_sqm")


def area_rent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical rent, size and rent per square metre of the listings of each area."""
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs"))
    cards = run_cards(cards_from_pages(read_table(spark, data_dir, "index_pages")), runs)
    return area_rents(cards, read_table(spark, data_dir, "detail_pages"))


def area_key(area: F.Column) -> F.Column:
    """Area name with surrounding white space removed and NFC-normalized, so
    decomposed and composed spellings group together; case is kept."""
    return nfc(F.regexp_replace(area, r"(?U)^\s+|\s+$", ""))


@pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normalization (Spark has no built-in for it)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def queue_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, cards, details = load_listing_inputs(spark, data_dir)
    eligible = cards_with_details(cards, details).where(is_eligible())
    per_run = eligible.select("search_id", "queue_rank", "run_id", "link").distinct()
    return per_run.groupBy("search_id", "queue_rank").agg(
        F.count(F.lit(1)).alias("n_cards"), F.count_distinct("link").alias("n_links"))


def approx_distinct_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact count of completed runs and a HyperLogLog++
    estimate of distinct links shown (bounded memory per day)."""
    runs = ok_runs(read_table(spark, data_dir, "crawl_runs")).withColumn("day", lf.utc_date(F.col("started_at")))
    cards = run_cards(cards_from_pages(read_table(spark, data_dir, "index_pages")), runs) \
        .withColumn("day", lf.utc_date(F.col("started_at")))
    per_day_runs = runs.groupBy("day").agg(F.count(F.lit(1)).alias("n_runs"))
    per_day_links = cards.groupBy("day").agg(F.approx_count_distinct("link", 0.01).alias("approx_links"))
    return per_day_runs.join(per_day_links, on="day", how="left").select(
        "day", "n_runs", F.coalesce(F.col("approx_links"), F.lit(0)).cast("long").alias("approx_links"))


def fetch_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = read_table(spark, data_dir, "detail_pages").select(
        "fetch_id", "url", "http_status", "fetched_at", "ingested_at").dropDuplicates(["fetch_id"])
    late = F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    return fetches.withColumn("day", lf.utc_date(F.col("fetched_at"))).groupBy("day", "http_status").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if(late).alias("n_late"),
        F.count_distinct("url").alias("n_urls"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FETCH_OUTCOMES_BY_DAY_SQL = """
WITH fetches AS (SELECT DISTINCT ON (fetch_id) * FROM detail_pages)
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day, http_status, COUNT(*)::BIGINT AS n_fetches,
       COUNT(*) FILTER (WHERE ingested_at > fetched_at + INTERVAL 1 HOUR)::BIGINT AS n_late,
       COUNT(DISTINCT url)::BIGINT AS n_urls
FROM fetches GROUP BY day, http_status
"""

ACTIVE_RECIPIENTS_SQL = """
SELECT r.run_id, r.search_id,
       COALESCE(LIST_SORT(LIST(DISTINCT LOWER(TRIM(s.address))) FILTER (WHERE s.address IS NOT NULL)), []) AS recipients,
       COALESCE(LEN(LIST(DISTINCT LOWER(TRIM(s.address))) FILTER (WHERE s.address IS NOT NULL)), 0)::INTEGER AS n_recipients
FROM crawl_runs r
LEFT JOIN subscribers s ON s.search_id = r.search_id AND s.subscribed_at <= r.started_at
     AND (s.unsubscribed_at IS NULL OR s.unsubscribed_at > r.started_at)
WHERE r.status = 'ok'
GROUP BY r.run_id, r.search_id
"""

PAGE_STORE_DEDUP_SQL = """
SELECT 'index_pages' AS table_name, page_id AS page_key, COUNT(*)::BIGINT AS n_copies,
       COUNT(DISTINCT (run_id, page_no, url, fetched_at, ingested_at, html)) = 1 AS identical
FROM index_pages GROUP BY page_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'detail_pages', fetch_id, COUNT(*)::BIGINT,
       COUNT(DISTINCT (run_id, url, fetched_at, ingested_at, http_status, html)) = 1
FROM detail_pages GROUP BY fetch_id HAVING COUNT(*) > 1
"""


def price_changes_from(details: DataFrame) -> DataFrame:
    """Fetches whose rent or size text differs from the same listing's
    previous fetch (ordered by fetched_at, then fetch_id), over fetches
    where both fields were extracted."""
    priced = details.where(F.col("rent").isNotNull() & F.col("size").isNotNull()).select(
        "url", "fetch_id", "run_id", "fetched_at", "rent", "size",
        F.struct("fetch_id", "rent", "size").alias("_this"))
    with_prev = previous_in_order(priced, ["url"], "fetched_at", "fetch_id", "_this", "_prev")
    changed = with_prev.where(F.col("_prev").isNotNull() & (
        (F.col("_prev.rent") != F.col("rent")) | (F.col("_prev.size") != F.col("size"))))
    return changed.select("url", "fetch_id", "run_id", "fetched_at",
                          F.col("_prev.fetch_id").alias("previous_fetch_id"),
                          F.col("_prev.rent").alias("previous_rent"), "rent",
                          F.col("_prev.size").alias("previous_size"), "size")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, the fetches in which its rent or size text changed."""
    return price_changes_from(details_from_pages(read_table(spark, data_dir, "detail_pages")))


def queue_trend_from(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per (area, week of the run's start, queue rank): eligible cards (a
    listing once per run) and their share of the area's eligible cards that
    week.  Weeks start on Monday, in UTC."""
    eligible = cards_with_details(cards, details).where(is_eligible())
    day = lf.utc_date(F.col("started_at"))
    monday = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    per_run = eligible.select("run_id", "link", "queue_rank", area_key(F.col("area")).alias("area_key"),
                              monday.alias("week")).distinct()
    counts = per_run.groupBy("area_key", "week", "queue_rank").agg(F.count(F.lit(1)).alias("n_cards"))
    totals = counts.groupBy("area_key", "week").agg(F.sum("n_cards").alias("_total"))
    return counts.join(totals, on=["area_key", "week"], how="inner").select(
        "area_key", "week", "queue_rank", "n_cards", (F.col("n_cards") / F.col("_total")).alias("share"))


def area_queue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How eligible listings of each area spread over queue ranks, week by week."""
    _runs, cards, details = load_listing_inputs(spark, data_dir)
    return queue_trend_from(cards, details)
