"""Personal digests and catch-up messages equal a recomputation in plain Python."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_digest_brute_force import cards_of, detail_of

from tablewise.functions.listings import BASE_URL, FALLBACK_BODY, FALLBACK_SUBJECT, NEWS_SUBJECT
from tablewise.plans import catch_up, new_listings, personal_digests
from tablewise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl(request, data_root):
    """The folder, its subscribers and, per completed run in order, the cards, new links and detail pages."""
    data_dir = os.path.join(data_root, request.param)
    tables = {name: pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas()
              for name in ("crawl_runs", "index_pages", "detail_pages", "subscribers")}
    fetches = tables["detail_pages"]
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()].sort_values(["fetched_at", "fetch_id"])
    latest = {(f.run_id, f.url): f.html for f in fetches.itertuples()}
    pages = {run_id: list(group.itertuples()) for run_id, group in tables["index_pages"].drop_duplicates("page_id").groupby("run_id")}
    runs, before = [], {}
    ok = tables["crawl_runs"][tables["crawl_runs"].status == "ok"]
    for run in ok.sort_values(["started_at", "run_id"]).itertuples():
        cards = [(p.page_no, pos, p.page_id, area, BASE_URL + href) for p in pages.get(run.run_id, [])
                 for pos, area, href in cards_of(p.html) if area is not None and href is not None]
        links = {card[-1] for card in cards}
        runs.append((run, cards, links - before.get(run.search_id, set()), {link: latest.get((run.run_id, link)) for link in links}))
        before[run.search_id] = links
    return data_dir, tables["subscribers"], runs


def subscribed(subscribers, run):
    return subscribers[(subscribers.search_id == run.search_id) & (subscribers.subscribed_at <= run.started_at)
                       & (subscribers.unsubscribed_at.isna() | (subscribers.unsubscribed_at > run.started_at))]


def message(cards, pages, own_age, queue_since):
    lines = []
    for page_no, pos, page_id, area, link in cards:
        d = detail_of(pages[link], queue_since) if pages[link] is not None else {"reason": "no_detail"}
        if d["reason"] is None and d["max_age"] >= own_age:
            lines.append(((d["rank"], d["age"], page_no, pos, page_id),
                          f"{area}{d['age']} år, Köplats: {d['rank']}, {d['rent']}, {d['size']}\n{link}\n \n"))
    body = "".join(line for _, line in sorted(lines))
    return (len(lines), NEWS_SUBJECT, body) if lines else (0, FALLBACK_SUBJECT, FALLBACK_BODY)


def test_personal_digests(spark, crawl, tmp_path):
    data_dir, subscribers, runs = crawl
    # Made-up settings: four ages and five queue dates.
    settings = read_table(spark, data_dir, "subscribers").select(
        "subscriber_id", (F.col("subscriber_id") % 4 * 3 + 20).cast("int").alias("own_age"),
        F.date_add(F.lit("2009-01-01").cast("date"), (F.col("subscriber_id") % 5 * 400).cast("int")).alias("queue_since"))
    want, known = {}, {}
    for run, cards, new, pages in runs:
        for s in subscribed(subscribers, run).itertuples():
            mine = s.subscriber_id % 4 * 3 + 20, dt.datetime(2009, 1, 1) + dt.timedelta(days=s.subscriber_id % 5 * 400)
            if (run.run_id, mine) not in known:
                known[run.run_id, mine] = message([card for card in cards if card[-1] in new], pages, *mine)
            want[run.run_id, s.subscriber_id] = (s.address.strip().lower(), *known[run.run_id, mine])
    sent = personal_digests.run_personal_digests(spark, data_dir, settings, f"{tmp_path}/out").collect()
    assert len(sent) == len(want)
    assert {(r.run_id, r.subscriber_id): (r.address, r.n_items, r.subject, r.body) for r in sent} == want
    assert len({body for *_, body in want.values()}) > len(runs) / 4


def test_personal_digest_without_settings_is_the_common_one(spark, crawl, tmp_path):
    data_dir, _, _ = crawl
    none = spark.createDataFrame([], "subscriber_id long, own_age int, queue_since date")
    sent = personal_digests.run_personal_digests(spark, data_dir, none, f"{tmp_path}/out")
    common = new_listings.run_new_listing_digest(spark, data_dir, f"{tmp_path}/state")
    same = ["run_id", "n_items", "subject", "body"]
    assert sent.count() > 0
    assert sent.select(*same).subtract(common.select(*same)).isEmpty()


def test_unannounced_listings(spark, crawl, tmp_path):
    data_dir, subscribers, runs = crawl
    eligible, missed, announced, last = {}, {}, set(), {}
    for run, cards, new, pages in runs:
        last[run.search_id] = run
        for link, page in pages.items():
            d = detail_of(page) if page is not None else {"reason": "no_detail"}
            reason = d["reason"] or (None if d["max_age"] >= 25 else "ineligible")
            key = run.search_id, link
            if reason is None:
                eligible.setdefault(key, []).append((run.run_id, next(c for c in reversed(sorted(cards)) if c[-1] == link), d))
                announced |= {key} if link in new else set()
            elif link in new and key not in eligible:
                missed[key] = run.run_id, reason
    want = {key: (seen[0][0], len(seen), *missed[key]) for key, seen in eligible.items() if key not in announced}
    found = catch_up.run_unannounced_listings(spark, data_dir, f"{tmp_path}/out")
    assert {(r.search_id, r.link): tuple(r)[2:] for r in found.collect()} == want

    messages = {}
    for search, link in want:
        _, card, _ = eligible[search, link][-1]
        messages.setdefault(search, []).append((card, eligible[search, link][-1][2]))
    sent = spark.read.parquet(f"{tmp_path}/out/messages").collect()
    assert {r.search_id for r in sent} == set(messages)
    for r in sent:
        lines = sorted(((d["rank"], d["age"], *card[:3]), f"{card[3]}{d['age']} år, Köplats: {d['rank']}, {d['rent']}, {d['size']}\n{card[4]}\n \n")
                       for card, d in messages[r.search_id])
        assert (r.n_items, r.body) == (len(lines), "".join(line for _, line in lines))
        assert r.recipients == ", ".join(sorted({a.strip().lower() for a in subscribed(subscribers, last[r.search_id]).address}))
