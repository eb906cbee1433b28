"""The per-run digest recomputed in plain Python from a regex reading of the
raw pages must equal the Spark job's digest for every completed run."""

import datetime as dt
import html as htmllib
import os
import re

import pyarrow.parquet as pq
import pytest

from tablewise.functions.listings import AGE_MARKER, BASE_URL
from tablewise.plans import listings

HIDDEN = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)
CARD_START = re.compile(r"<div\b[^>]*\bclass\s*=\s*\"([^\"]*)\"[^>]*>", re.I)
AREA = re.compile(r"<div\b[^>]*\bclass=\"([^\"]*)\"[^>]*>(.*?)</div>", re.S)
ANCHOR = re.compile(r"<a\b([^>]*)>", re.I)
HREF = re.compile(r"\bhref=\"([^\"]*)\"")
FACTS = re.compile(r"<div\b[^>]*\bclass=\"col33\"[^>]*>\s*<div\b[^>]*\bclass=\"inner\"[^>]*>(.*?)</div>", re.S)
BOX = re.compile(r"<div\b[^>]*\bid=\"statistik-box\"[^>]*\bclass=\"box secondary\"[^>]*>(.*?)</div>", re.S)
CUTOFF = dt.datetime(2012, 2, 6)


def text_of(fragment):
    return htmllib.unescape(re.sub(r"<[^>]+>", "", fragment))


def cards_of(page):
    page = HIDDEN.sub("", page)
    starts = [m for m in CARD_START.finditer(page) if "m-apartment-card" in m.group(1).split()]
    out = []
    for k, m in enumerate(starts):
        segment = page[m.end():starts[k + 1].start() if k + 1 < len(starts) else len(page)]
        area = next((text_of(a.group(2)) for a in AREA.finditer(segment)
                     if "m-apartment-card__area" in a.group(1).split()), None)
        anchor = ANCHOR.search(segment)
        href = None
        if anchor is not None:
            h = HREF.search(anchor.group(1))
            href = htmllib.unescape(h.group(1)) if h else None
        out.append((k + 1, area, href))
    return out


def detail_of(page, cutoff=CUTOFF):
    page = HIDDEN.sub("", page)
    text = text_of(page)
    i = text.find(AGE_MARKER)
    if i < 0:
        return {"reason": "no_age"}
    age = text[i + len(AGE_MARKER):i + len(AGE_MARKER) + 2]
    try:
        max_age = int(re.sub(r"\s", "", age))
    except ValueError:
        return {"reason": "bad_age"}
    facts = FACTS.search(page)
    inner = text_of(facts.group(1)) if facts else ""
    j, k = inner.find("kr/mån"), inner.find("kvm")
    if j < 0:
        return {"reason": "no_rent"}
    if k < 0:
        return {"reason": "no_size"}
    rent, size = inner[max(j - 5, 0):j + 6], inner[max(k - 3, 0):k + 3]
    box = BOX.search(page)
    if box is None:
        return {"reason": "no_queue_box"}
    btext = text_of(box.group(1))
    b = btext.find("2")
    if b < 0:
        return {"reason": "no_queue_dates"}
    rank = 4
    for pos, token in enumerate(btext[b:b + 32].split(), start=1):
        try:
            if dt.datetime.strptime(token, "%Y-%m-%d") >= cutoff:
                rank = pos
                break
        except ValueError:
            return {"reason": "bad_queue_date"}
    return {"reason": None, "age": age, "max_age": max_age, "rent": rent, "size": size, "rank": rank}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_digest_equals_plain_python(spark, data_root, folder):
    mid_dir = os.path.join(data_root, folder)
    runs = pq.read_table(os.path.join(mid_dir, "crawl_runs.parquet")).to_pandas()
    ok = runs[runs.status == "ok"]
    pages = pq.read_table(os.path.join(mid_dir, "index_pages.parquet")).to_pandas().drop_duplicates("page_id")
    fetches = pq.read_table(os.path.join(mid_dir, "detail_pages.parquet")).to_pandas()
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()].drop_duplicates("fetch_id")
    latest = {}
    for f in fetches.sort_values(["fetched_at", "fetch_id"]).itertuples():
        latest[(f.run_id, f.url)] = f.html
    want = {}
    for run in ok.itertuples():
        entries = []
        for p in pages[pages.run_id == run.run_id].itertuples():
            for pos, area, href in cards_of(p.html):
                if area is None or href is None:
                    continue
                link = BASE_URL + href
                page = latest.get((run.run_id, link))
                if page is None:
                    continue
                d = detail_of(page)
                if d["reason"] is not None or d["max_age"] < 25:
                    continue
                line = f"{area}Age:{d['age']}, Top {d['rank']}, {d['rent']}, {d['size']}\n{link}\n \n"
                entries.append(((d["rank"], d["age"], p.page_no, pos, p.page_id), line))
        entries.sort(key=lambda e: e[0])
        want[run.run_id] = (len(entries), "".join(line for _, line in entries))
    got = {r.run_id: (r.n_items, r.body) for r in
           listings.listing_digest_from(*listings.load_listing_inputs(spark, mid_dir)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_outbox_equals_plain_python(spark, data_root, folder, tmp_path):
    from tablewise.plans import new_listings
    data_dir = os.path.join(data_root, folder)
    runs = pq.read_table(os.path.join(data_dir, "crawl_runs.parquet")).to_pandas()
    ok = runs[runs.status == "ok"].sort_values(["started_at", "run_id"])
    pages = pq.read_table(os.path.join(data_dir, "index_pages.parquet")).to_pandas().drop_duplicates("page_id")
    fetches = pq.read_table(os.path.join(data_dir, "detail_pages.parquet")).to_pandas()
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()].drop_duplicates("fetch_id")
    subs = pq.read_table(os.path.join(data_dir, "subscribers.parquet")).to_pandas()
    latest = {}
    for f in fetches.sort_values(["fetched_at", "fetch_id"]).itertuples():
        latest[(f.run_id, f.url)] = f.html
    previous_links = {}
    want = {}
    for run in ok.itertuples():
        cards = []
        for p in pages[pages.run_id == run.run_id].itertuples():
            for pos, area, href in cards_of(p.html):
                if area is not None and href is not None:
                    cards.append((p.page_no, pos, p.page_id, area, BASE_URL + href))
        seen = previous_links.get(run.search_id, set())
        entries = []
        for page_no, pos, page_id, area, link in cards:
            if link in seen:
                continue
            page = latest.get((run.run_id, link))
            if page is None:
                continue
            d = detail_of(page)
            if d["reason"] is not None or d["max_age"] < 25:
                continue
            line = f"{area}{d['age']} år, Köplats: {d['rank']}, {d['rent']}, {d['size']}\n{link}\n \n"
            entries.append(((d["rank"], d["age"], page_no, pos, page_id), line))
        previous_links[run.search_id] = {c[4] for c in cards}
        entries.sort(key=lambda e: e[0])
        active = subs[(subs.search_id == run.search_id) & (subs.subscribed_at <= run.started_at)
                      & (subs.unsubscribed_at.isna() | (subs.unsubscribed_at > run.started_at))]
        recipients = ", ".join(sorted({a.strip().lower() for a in active.address}))
        if entries:
            message = ("NEW APARTMENTS!!", "".join(line for _, line in entries))
        else:
            message = ("Sad news: Nothing new :(", "Hopefully tomorrow brings better prospects")
        want[run.run_id] = (run.search_id, len(entries), *message, recipients)
    outbox = new_listings.run_new_listing_digest(spark, data_dir, str(tmp_path / "state"))
    got = {r.run_id: (r.search_id, r.n_items, r.subject, r.body, r.recipients) for r in outbox.collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_equal_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    runs = pq.read_table(os.path.join(data_dir, "crawl_runs.parquet")).to_pandas()
    ok_ids = set(runs[runs.status == "ok"].run_id)
    pages = pq.read_table(os.path.join(data_dir, "index_pages.parquet")).to_pandas().drop_duplicates("page_id")
    fetches = pq.read_table(os.path.join(data_dir, "detail_pages.parquet")).to_pandas()
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()].drop_duplicates("fetch_id")
    latest = {}
    for f in fetches.sort_values(["fetched_at", "fetch_id"]).itertuples():
        latest[(f.run_id, f.url)] = f.html
    want = set()
    for p in pages[pages.run_id.isin(ok_ids)].itertuples():
        for pos, area, href in cards_of(p.html):
            if area is None or href is None:
                continue
            link = BASE_URL + href
            page = latest.get((p.run_id, link))
            if page is None:
                want.add((p.run_id, p.page_no, pos, link, "no_detail"))
                continue
            d = detail_of(page)
            if d["reason"] is not None:
                want.add((p.run_id, p.page_no, pos, link, d["reason"]))
            elif d["max_age"] < 25:
                want.add((p.run_id, p.page_no, pos, link, "ineligible"))
    _runs, cards, details = listings.load_listing_inputs(spark, data_dir)
    got = {tuple(r) for r in listings.listing_rejects_from(cards, details).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_late_followups_equal_plain_python(spark, data_root, folder, tmp_path):
    from tablewise.plans import new_listings
    data_dir = os.path.join(data_root, folder)
    runs = pq.read_table(os.path.join(data_dir, "crawl_runs.parquet")).to_pandas()
    ok = runs[runs.status == "ok"].sort_values(["started_at", "run_id"])
    pages = pq.read_table(os.path.join(data_dir, "index_pages.parquet")).to_pandas()
    pages = pages.sort_values("ingested_at", kind="stable").drop_duplicates("page_id")
    fetches = pq.read_table(os.path.join(data_dir, "detail_pages.parquet")).to_pandas()
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()]
    fetches = fetches.sort_values("ingested_at", kind="stable").drop_duplicates("fetch_id")
    subs = pq.read_table(os.path.join(data_dir, "subscribers.parquet")).to_pandas()
    due = {run.run_id: None if run.finished_at is None or run.finished_at != run.finished_at else run.finished_at + dt.timedelta(hours=1)
           for run in ok.itertuples()}

    def late(page):
        return due.get(page.run_id) is not None and page.ingested_at > due[page.run_id]

    latest, latest_in_time = {}, {}
    for f in fetches.sort_values(["fetched_at", "fetch_id"]).itertuples():
        latest[(f.run_id, f.url)] = f.html
        if not late(f):
            latest_in_time[(f.run_id, f.url)] = f.html
    by_run = {run_id: list(group.itertuples()) for run_id, group in pages.groupby("run_id")}

    def eligible(page):
        d = detail_of(page) if page is not None else {"reason": "none"}
        return d if d["reason"] is None and d["max_age"] >= 25 else None

    previous_links, want = {}, {}
    for run in ok.itertuples():
        cards = [(p, pos, area, BASE_URL + href) for p in by_run.get(run.run_id, []) for pos, area, href in cards_of(p.html)
                 if area is not None and href is not None]
        missed = []
        for p, pos, area, link in cards:
            d = None if link in previous_links.get(run.search_id, set()) else eligible(latest.get((run.run_id, link)))
            if d and (late(p) or not eligible(latest_in_time.get((run.run_id, link)))):
                missed.append(((d["rank"], d["age"], p.page_no, pos, p.page_id),
                               f"{area}{d['age']} år, Köplats: {d['rank']}, {d['rent']}, {d['size']}\n{link}\n \n"))
        previous_links[run.search_id] = {link for *_, link in cards}
        if missed:
            active = subs[(subs.search_id == run.search_id) & (subs.subscribed_at <= run.started_at)
                          & (subs.unsubscribed_at.isna() | (subs.unsubscribed_at > run.started_at))]
            want[run.run_id] = (run.search_id, len(missed), "".join(line for _, line in sorted(missed)),
                                ", ".join(sorted({a.strip().lower() for a in active.address})))
    found = new_listings.run_late_followups(spark, data_dir, str(tmp_path / "followups"))
    assert {r.run_id: (r.search_id, r.n_items, r.body, r.recipients) for r in found.collect()} == want
    assert want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_rents_equal_plain_python(spark, data_root, folder):
    import statistics
    import unicodedata
    data_dir = os.path.join(data_root, folder)
    runs = pq.read_table(os.path.join(data_dir, "crawl_runs.parquet")).to_pandas()
    ok_ids = set(runs[runs.status == "ok"].run_id)
    pages = pq.read_table(os.path.join(data_dir, "index_pages.parquet")).to_pandas()
    fetches = pq.read_table(os.path.join(data_dir, "detail_pages.parquet")).to_pandas()
    fetches = fetches[(fetches.http_status == 200) & fetches.html.notna()].sort_values(["fetched_at", "fetch_id"])
    latest = dict(zip(fetches.url, fetches.html))

    def number(text, label, unit):
        found = re.search(f"{label}(.*?){unit}", text, re.S)
        value = found.group(1).strip() if found else ""
        return int(value) if re.fullmatch("[0-9]+", value) else None

    shown = {(unicodedata.normalize("NFC", area.strip()), BASE_URL + href)
             for p in pages[pages.run_id.isin(ok_ids)].itertuples() for _, area, href in cards_of(p.html)
             if area is not None and href is not None}
    areas = {}
    for area, link in shown:
        facts = FACTS.search(HIDDEN.sub("", latest.get(link, "")))
        inner = text_of(facts.group(1)) if facts else ""
        rent, size = number(inner, "Hyra", "kr/mån"), number(inner, "Yta", "kvm")
        areas.setdefault(area, []).append((rent, size, rent / size if rent is not None and size else None))

    def median(values):
        values = [v for v in values if v is not None]
        return statistics.median(values) if values else None

    want = {area: (len(rows), sum(r[0] is not None for r in rows), *map(median, zip(*rows))) for area, rows in areas.items()}
    got = {r.area_key: tuple(r)[1:] for r in listings.area_rent_report(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for area, row in want.items():
        assert got[area] == pytest.approx(row), area


def test_details_read_their_pages_once(spark, data_root):
    """The plan behind the extracted details scans the page store a single time."""
    from tablewise.operators.html import extract_detail_texts
    pages = spark.read.parquet(os.path.join(data_root, "odd", "detail_pages.parquet")).select("fetch_id", "url", "html")
    plan = extract_detail_texts(pages)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
