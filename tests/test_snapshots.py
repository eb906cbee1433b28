import datetime as dt

from pyspark.sql import functions as F

from tablewise.functions import listings as lf
from tablewise.plans import listings as pl


def _runs_and_cards(spark, snapshots):
    """Made-up runs of one search and the card links each run listed."""
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [(r, 7, f"u{r}", base + dt.timedelta(days=r), base + dt.timedelta(days=r, hours=1), "ok")
         for r in range(1, len(snapshots) + 1)],
        "run_id long, search_id long, index_url string, started_at timestamp, finished_at timestamp, status string")
    cards = spark.createDataFrame(
        [(r, 100 + r, 1, pos, "Area", f"/{link}/", f"{lf.BASE_URL}/{link}/")
         for r, links in enumerate(snapshots, start=1) for pos, link in enumerate(links, start=1)]
        or [(0, 0, 0, 0, "", "", "")],
        "run_id long, page_id long, page_no int, card_pos int, area string, href string, link string")
    ok = pl.ok_runs(runs)
    return ok, pl.run_cards(cards, ok)


def test_new_since_previous_snapshot(spark):
    snaps = [["a", "b"], ["b", "c", "c"], ["a", "c"], [], ["a"]]
    runs, cards = _runs_and_cards(spark, snaps)
    fresh = pl.new_cards(cards, pl.snapshots(cards))
    got = {}
    for r in fresh.collect():
        got.setdefault(r.run_id, []).append(r.link.rsplit("/", 2)[-2])
    assert {k: sorted(v) for k, v in got.items()} == {1: ["a", "b"], 2: ["c", "c"], 3: ["a"], 5: ["a"]}


def test_failed_runs_do_not_reset_the_state(spark):
    snaps = [["a"], ["b"], ["a"]]
    runs, cards = _runs_and_cards(spark, snaps)
    failed = runs.where("run_id = 2").withColumn("status", F.lit("failed"))
    all_runs = runs.where("run_id <> 2").drop("prev_run_id").unionByName(failed.drop("prev_run_id"))
    ok = pl.ok_runs(all_runs)
    good_cards = pl.run_cards(cards.select(*pl.CARD_COLUMNS).where("run_id <> 2"), ok)
    fresh = pl.new_cards(good_cards, pl.snapshots(good_cards))
    assert sorted(r.run_id for r in fresh.collect()) == [1]


def test_outbox_has_one_message_per_run_with_fallback(spark):
    snaps = [["a"], ["a"]]
    runs, cards = _runs_and_cards(spark, snaps)
    details = spark.createDataFrame([], "fetch_id long, run_id long, url string, fetched_at timestamp, "
                                        "age_text string, max_age int, rent string, size string, "
                                        "queue_tokens array<string>, queue_rank int, reason string")
    subs = spark.createDataFrame(
        [(1, 7, " Ann@Mail.Example ", dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc), None),
         (2, 7, "ann@mail.example", dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc), None),
         (3, 7, "late@mail.example", dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc), None)],
        "subscriber_id long, search_id long, address string, subscribed_at timestamp, unsubscribed_at timestamp")
    out = {r.run_id: r for r in pl.new_listing_outbox(runs, cards, details, pl.snapshots(cards), subs).collect()}
    assert set(out) == {1, 2}
    assert out[2].subject == lf.FALLBACK_SUBJECT and out[2].body == lf.FALLBACK_BODY
    assert out[1].n_items == 0 and out[1].recipients == "ann@mail.example"
    assert out[2].recipients == "ann@mail.example, late@mail.example"


def test_price_changes_follow_fetch_order(spark):
    # made-up fetches of two listings, one of them fetched far more often
    base = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(200):
        rent = "4000 kr/mån" if i < 120 else "4100 kr/mån"
        rows.append((i, 1, "hot", base + dt.timedelta(hours=i), rent, "40 kvm"))
    rows += [(1000, 2, "b", base, "5000 kr/mån", "30 kvm"), (1001, 3, "b", base + dt.timedelta(days=1), None, "30 kvm"),
             (1002, 4, "b", base + dt.timedelta(days=2), "5000 kr/mån", "31 kvm")]
    details = spark.createDataFrame(rows, "fetch_id long, run_id long, url string, fetched_at timestamp, "
                                          "rent string, size string")
    got = sorted((r.url, r.fetch_id, r.previous_fetch_id) for r in pl.price_changes_from(details).collect())
    assert got == [("b", 1002, 1000), ("hot", 120, 119)]


def test_one_named_run_on_fresh_state_equals_the_full_job(spark, small_dir):
    from tablewise.plans.new_listings import run_new_listing_digest
    from tablewise.session import new_output_dir

    full = run_new_listing_digest(spark, small_dir, new_output_dir(spark, "full"))
    expected = full.where("run_id = 1000000060").collect()
    assert expected
    named = run_new_listing_digest(spark, small_dir, new_output_dir(spark, "named"), run_id=1000000060).collect()
    assert named == expected


def test_only_the_folders_of_wanted_batches_are_read(spark, tmp_path):
    from tablewise.sources.state import read_committed, read_state_table
    for batch in range(3):
        runs = spark.range(batch * 10, batch * 10 + 2).withColumnRenamed("id", "run_id")
        runs.write.parquet(f"{tmp_path}/commits/batch={batch}")
        runs.withColumn("link", F.lit("x")).write.parquet(f"{tmp_path}/snapshots/batch={batch}")
    rows = read_state_table(spark, str(tmp_path), "snapshots", read_committed(spark, str(tmp_path)), "run_id long, link string", [1])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "FileScan" in line and "link" in line][0].split("PartitionFilters: [")[1]
    assert filters.split("]")[0].count("batch") and "= 1" in filters.split("]")[0]
    assert sorted(r.run_id for r in rows.collect()) == [10, 11]


def test_runs_in_several_batches_equal_one_batch(spark, small_dir, tmp_path):
    from tablewise.plans.new_listings import run_new_listing_digest
    runs = [r.run_id for r in spark.read.parquet(f"{small_dir}/crawl_runs.parquet").where("status = 'ok'").orderBy("started_at").limit(2).collect()]
    for run_id in runs:
        run_new_listing_digest(spark, small_dir, f"{tmp_path}/stepwise", run_id=run_id)
    stepwise = run_new_listing_digest(spark, small_dir, f"{tmp_path}/stepwise")
    assert sorted(stepwise.collect()) == sorted(run_new_listing_digest(spark, small_dir, f"{tmp_path}/once").collect())
