"""Whole-job checks over the test tables (sf0.01 and the dirty 'odd' copy)."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.plans import customers, listings, models, new_listings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def any_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(data_dir, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_segment_spend_matches_sql(spark, any_dir):
    want = sorted(_duck(any_dir, ["shoppers", "month_spend"]).execute(customers.SEGMENT_SPEND_SQL).fetchall())
    got = sorted(tuple(r) for r in customers.segment_spend(spark, any_dir).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=1e-12)


def test_spend_describe_matches_pandas(spark, any_dir):
    pdf = _duck(any_dir, ["month_spend"]).execute("SELECT ave_month_spend FROM month_spend").df()
    v = pdf["ave_month_spend"].dropna().to_numpy()
    row = customers.spend_describe(spark, any_dir).first()
    assert row.n == len(v)
    assert (row.q25, row.median, row.q75) == pytest.approx(tuple(np.quantile(v, [0.25, 0.5, 0.75])))
    assert row.std == pytest.approx(np.std(v, ddof=1))


def test_quarantine_and_clean_rows_make_the_file(spark, any_dir, tmp_path):
    out = str(tmp_path / "q")
    quarantined = customers.run_customer_quarantine(spark, any_dir, out)
    clean = spark.read.parquet(f"{out}/clean")
    shoppers = spark.read.parquet(f"{any_dir}/shoppers.parquet")
    assert clean.count() + quarantined.count() == shoppers.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_digest_and_rejects_cover_every_valid_card(spark, any_dir):
    runs, cards, details = listings.load_listing_inputs(spark, any_dir)
    n_valid = cards.count()
    digest = listings.listing_digest_from(runs, cards, details)
    rejects = listings.listing_rejects_from(cards, details)
    assert digest.agg(F.sum("n_items")).first()[0] + rejects.count() == n_valid
    assert digest.count() == runs.count()


def test_incremental_outbox_agrees_with_new_links(spark, any_dir, tmp_path):
    outbox = new_listings.run_new_listing_digest(spark, any_dir, str(tmp_path / "state"))
    runs = listings.ok_runs(spark.read.parquet(f"{any_dir}/crawl_runs.parquet"))
    assert outbox.count() == runs.count()
    replay = new_listings.run_new_listing_digest(spark, any_dir, str(tmp_path / "state"))
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, outbox.collect()))
    summary = new_listings.search_summary(spark, any_dir)
    assert summary.agg(F.sum("n_new_items")).first()[0] == outbox.agg(F.sum("n_items")).first()[0]


def test_holdout_split_size(spark, any_dir):
    split = models.holdout_split(spark, any_dir)
    n = split.count()
    assert split.where("is_test").count() == math.ceil(3 * n / 10)


def test_prospect_scores_are_null_exactly_when_unscorable(spark, any_dir):
    vectors = {r.customer_id: r for r in models.feature_vectors_for_scoring(spark, any_dir).collect()}
    probs = {r.customer_id: r for r in models.buyer_probabilities(spark, any_dir).collect()}
    assert set(vectors) == set(probs)
    for cid, v in vectors.items():
        assert (v.reason is None) == (probs[cid].p1 is not None)
        if v.reason is None:
            assert probs[cid].p0 == pytest.approx(1 - probs[cid].p1)


def test_price_changes_match_brute_force(spark, any_dir):
    details = listings.details_from_pages(spark.read.parquet(f"{any_dir}/detail_pages.parquet"))
    got = sorted(tuple(r) for r in listings.price_changes_from(details).select(
        "url", "fetch_id", "previous_fetch_id", "previous_rent", "rent").collect())
    pdf = details.where("rent IS NOT NULL AND size IS NOT NULL").select(
        "url", "fetch_id", "fetched_at", "rent", "size").toPandas().sort_values(["url", "fetched_at", "fetch_id"])
    want = []
    for _, g in pdf.groupby("url"):
        rows = g.to_dict("records")
        for prev, cur in zip(rows, rows[1:]):
            if (prev["rent"], prev["size"]) != (cur["rent"], cur["size"]):
                want.append((cur["url"], cur["fetch_id"], prev["fetch_id"], prev["rent"], cur["rent"]))
    assert got == sorted(want)


def test_saved_models_reload_to_the_same_scores(spark, data_root, tmp_path):
    mid = os.path.join(data_root, "sf0.01")
    prospects = spark.read.parquet(f"{mid}/prospects.parquet")
    scores = models.run_buyer_classifier(spark, mid, str(tmp_path / "buyer"))
    again = models.score_buyers_with_saved_model(spark, str(tmp_path / "buyer" / "model"), prospects)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, scores.collect()), key=repr)
    predictions = models.run_spend_regression(spark, mid, str(tmp_path / "spend"))
    again = models.predict_spend_with_saved_model(spark, str(tmp_path / "spend" / "model"), prospects)
    want = {r.customer_id: r for r in predictions.collect()}
    for r in again.collect():
        w = want[r.customer_id]
        assert (r.predicted_log_spend is None) == (w.predicted_log_spend is None)
        if r.predicted_log_spend is not None:
            assert r.predicted_log_spend == pytest.approx(w.predicted_log_spend, rel=1e-12)
            assert r.predicted_spend == w.predicted_spend


def test_digest_of_a_run_range_equals_the_full_digest_rows(spark, mid_dir, tmp_path):
    full = {r.run_id: tuple(r) for r in listings.run_listing_digest(spark, mid_dir, str(tmp_path / "all")).collect()}
    ids = sorted(full)
    lo, hi = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    part = listings.run_listing_digest(spark, mid_dir, str(tmp_path / "part"), lo, hi).collect()
    assert {r.run_id for r in part} == {i for i in ids if lo <= i <= hi}
    assert all(full[r.run_id] == tuple(r) for r in part)


def test_subscriber_volume_matches_brute_force(spark, any_dir):
    runs, cards, details = listings.load_listing_inputs(spark, any_dir)
    subscribers = spark.read.parquet(f"{any_dir}/subscribers.parquet")
    outbox = listings.new_listing_outbox(runs, cards, details, listings.snapshots(cards), subscribers)
    got = {r.subscriber_id: r for r in new_listings.digest_volume_per_subscriber(outbox, runs, subscribers).collect()}
    sent = outbox.join(runs.select("run_id", "started_at"), "run_id").toPandas()
    subs = subscribers.toPandas()
    assert set(got) == set(subs["subscriber_id"])
    for s in subs.itertuples():
        mine = sent[(sent.search_id == s.search_id) & (sent.started_at >= s.subscribed_at)]
        if s.unsubscribed_at is not None and s.unsubscribed_at == s.unsubscribed_at:
            mine = mine[mine.started_at < s.unsubscribed_at]
        r = got[s.subscriber_id]
        assert r.address == s.address.strip().lower()
        assert (r.n_messages, r.n_news_messages, r.n_items) == (
            len(mine), int((mine.n_items > 0).sum()), int(mine.n_items.sum()))
        assert r.n_messages == r.n_news_messages + r.n_fallback_messages


def test_area_queue_trend_matches_brute_force(spark, any_dir):
    import datetime as dt
    import unicodedata
    runs, cards, details = listings.load_listing_inputs(spark, any_dir)
    got = {(r.area_key, r.week, r.queue_rank): (r.n_cards, r.share)
           for r in listings.queue_trend_from(cards, details).collect()}
    eligible = listings.cards_with_details(cards, details).where(listings.is_eligible()).select(
        "run_id", "link", "queue_rank", "area", "started_at").toPandas()
    want_counts = {}
    seen = set()
    for r in eligible.itertuples():
        area = unicodedata.normalize("NFC", r.area.strip())
        day = r.started_at.tz_convert("UTC").date() if r.started_at.tzinfo else r.started_at.date()
        week = day - dt.timedelta(days=day.weekday())
        key = (r.run_id, r.link, r.queue_rank, area, week)
        if key in seen:
            continue
        seen.add(key)
        want_counts[(area, week, r.queue_rank)] = want_counts.get((area, week, r.queue_rank), 0) + 1
    assert {k: v[0] for k, v in got.items()} == want_counts
    totals = {}
    for (area, week, _), n in want_counts.items():
        totals[(area, week)] = totals.get((area, week), 0) + n
    for k, (n, share) in got.items():
        assert share == pytest.approx(n / totals[k[:2]])
