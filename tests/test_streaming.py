"""Streaming jobs: input arriving in two parts with a restart in between
must end where the batch jobs end."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewise.plans import listings, new_listings
from tablewise.streaming import listings as streams


class Arrivals:
    """The listing tables cut in parts by time, delivered one part after the
    other into the same source folder (subscriptions whole, with the first
    part)."""

    TABLES = (("crawl_runs", "started_at"), ("index_pages", "ingested_at"),
              ("detail_pages", "ingested_at"), ("subscribers", "subscribed_at"))

    def __init__(self, data_dir, folder, parts=2):
        self.data_dir, self.folder, self.parts = data_dir, str(folder), parts
        os.makedirs(self.folder, exist_ok=True)

    def deliver(self, part):
        for name, ts in self.TABLES:
            table = pq.read_table(os.path.join(self.data_dir, f"{name}.parquet")).sort_by(ts)
            edges = [table.num_rows * i // self.parts for i in range(self.parts + 1)]
            if name == "subscribers":
                edges[1:] = [table.num_rows] * self.parts      # reference data: all of it arrives first
            piece = table.slice(edges[part - 1], edges[part] - edges[part - 1])
            pq.write_table(piece, os.path.join(self.folder, f"{name}-{part:04d}.parquet"))
        return self.folder


@pytest.fixture
def arrivals(mid_dir, tmp_path):
    return Arrivals(mid_dir, tmp_path / "source")


def test_card_counts_survive_a_restart(spark, mid_dir, arrivals, tmp_path):
    state = str(tmp_path / "state")
    streams.run_card_counts(spark, arrivals.deliver(1), state)
    counts = streams.run_card_counts(spark, arrivals.deliver(2), state)
    batch = listings.run_health(spark, mid_dir).where("n_pages > 0").select(
        "run_id", "n_pages", "n_cards", "n_valid_cards")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, batch.collect()))


def test_latest_details_merge_matches_batch(spark, mid_dir, arrivals, tmp_path):
    state = str(tmp_path / "state")
    streams.run_latest_details(spark, arrivals.deliver(1), state)
    merged = streams.run_latest_details(spark, arrivals.deliver(2), state)
    details = listings.details_from_pages(spark.read.parquet(f"{mid_dir}/detail_pages.parquet"))
    newest = listings.latest_per_key(details, ["url"], ["fetched_at", "fetch_id"])
    counts = details.groupBy("url").agg(F.count_distinct("fetch_id").alias("n_fetches"))
    want = newest.join(counts, "url").select(*streams.LATEST_COLUMNS, "n_fetches")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_incremental_stream_equals_batch_digest(spark, mid_dir, arrivals, tmp_path):
    state = str(tmp_path / "state")
    early = streams.run_new_listing_stream(spark, arrivals.deliver(1), state)
    assert early.count() > 0
    final = streams.run_new_listing_stream(spark, arrivals.deliver(2), state, input_complete=True)
    batch = new_listings.new_listing_digest(spark, mid_dir)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    # runs committed early are never rewritten
    early_rows = {r.run_id: tuple(r) for r in early.collect()}
    final_rows = {r.run_id: tuple(r) for r in final.collect()}
    assert all(final_rows[k] == v for k, v in early_rows.items())


def test_stream_waits_for_runs_without_finish_time(spark, data_root, tmp_path):
    """Stopped and restarted at several points, with completed runs that lack
    a finish time: nothing is committed early that the whole input changes."""
    odd = os.path.join(data_root, "odd")
    runs = spark.read.parquet(f"{odd}/crawl_runs.parquet")
    assert runs.where("status = 'ok' and finished_at is null").count() > 0
    arrivals, state = Arrivals(odd, tmp_path / "source", parts=4), str(tmp_path / "state")
    committed = []
    for part in (1, 2, 3, 4):
        outbox = streams.run_new_listing_stream(spark, arrivals.deliver(part), state, input_complete=part == 4)
        committed.append({r.run_id: tuple(r) for r in outbox.collect()})
    final = committed[-1]
    assert final == {r.run_id: tuple(r) for r in new_listings.new_listing_digest(spark, odd).collect()}
    assert 0 < len(committed[1]) < len(committed[2]) < len(final)
    assert all(final[run] == row for early in committed for run, row in early.items())


def test_tables_may_be_folders_of_files(spark, mid_dir, tmp_path):
    for name in ("crawl_runs", "index_pages", "detail_pages", "subscribers"):
        spark.read.parquet(f"{mid_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (streams.card_count_stream, streams.new_listing_stream):
        found, expected = (sorted(map(tuple, query(spark, folder).collect())) for folder in (str(tmp_path), mid_dir))
        assert found == expected and found
