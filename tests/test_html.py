import pyarrow as pa

from tablewise.operators import html

# Made-up listing pages for the tests, with the decoys a crawler meets:
# cards inside comments and scripts, entities, unclosed tags and a card
# whose inner area div carries a longer class name.
INDEX_PAGE = """<html><head><script>var t = '<div class="m-apartment-card"><a href="/x/">x</a></div>';</script>
<style>.m-apartment-card { color: red }</style></head><body>
<!-- <div class="m-apartment-card"><a href="/old/"></a><div class="m-apartment-card__area">old</div></div> -->
<div class="m-apartment-card m-apartment-card--promoted"><a href="/lagenhet/1/"><span>2 rum</span></a>
<div class="m-apartment-card__area">Sund&aring;s &amp; Ramoka</div><div><li>40 kvm<li>2 rum</div></div>
<div class="m-apartment-card"><a href="/lagenhet/2/?ref=karta">b</a><div class="m-apartment-card__area">
  Holmdal </div></div>
<div class="m-apartment-card"><div class="m-apartment-card__area">No link</div></div>
<div class="m-apartment-card"><a>no href</a><div class="m-apartment-card__area">Y</div></div>
<div class="other">not a card</div>
</body></html>"""


def test_cards_in_document_order_without_decoys():
    cards = html.cards_of(INDEX_PAGE)
    assert [c[0] for c in cards] == [1, 2, 3, 4]
    assert cards[0] == (1, "Sundås & Ramoka", "/lagenhet/1/")
    assert cards[1] == (2, "\n  Holmdal ", "/lagenhet/2/?ref=karta")
    assert cards[2] == (3, "No link", None)
    assert cards[3] == (4, "Y", None)


def test_area_div_inside_card_is_not_a_card():
    page = '<div class="m-apartment-card"><a href="/a/">a</a><div class="m-apartment-card__area">A</div></div>'
    assert len(html.cards_of(page)) == 1


def test_page_without_cards_gives_none():
    assert html.cards_of("<html><body><p>Inga lediga</body></html>") == []
    assert html.cards_of("") == []


DETAIL_PAGE = """<html><head><script>var tpl = "<div class='inner'>Hyra 0 kr/mån</div>";</script></head><body>
<div class="article"><h1>2 rum</h1><p>Text &ouml;ver</p><ul><li>H&ouml;gsta till&aring;tna &aring;lder: 30 &aring;r<li>x</ul></div>
<div class="col33"><div class="inner"><dl><dt>Hyra</dt><dd>10500 kr/mån</dd><dt>Yta</dt><dd>105 kvm</dd></dl></div>
<div id="statistik-box" class="box secondary"><h3>Kötid</h3>
<p>2013-03-03</p>
<p>2013-09-13</p>
</div></div>
<div class="col33"><div class="inner">second column</div></div></body></html>"""


def test_detail_texts_pick_first_elements_and_decode_entities():
    article, inner, box = html.detail_texts(DETAIL_PAGE)
    assert "Högsta tillåtna ålder: 30 år" in article
    assert inner == "Hyra10500 kr/månYta105 kvm"
    assert box == "Kötid\n2013-03-03\n2013-09-13\n"


def test_detail_box_needs_exact_class_text_and_id():
    page = ('<div class="col33"><div class="inner">i</div>'
            '<div id="statistik-box" class="secondary box">2013-01-01</div></div>')
    assert html.detail_texts(page)[2] is None
    page = page.replace('class="secondary box"', 'class="box secondary"')
    assert html.detail_texts(page)[2] == "2013-01-01"


def test_truncated_page_keeps_text_read_so_far():
    article, inner, box = html.detail_texts('<div class="article">Högsta tillåtna ålder: 2')
    assert article == "Högsta tillåtna ålder: 2" and inner is None and box is None


def test_extract_cards_as_a_spark_job(spark):
    from tablewise.plans.listings import cards_from_pages
    pages = spark.createDataFrame([(1, 10, 1, INDEX_PAGE), (1, 10, 1, INDEX_PAGE), (1, 11, 2, "<p>none</p>")],
                                  "run_id long, page_id long, page_no int, html string")
    rows = cards_from_pages(pages).orderBy("card_pos").collect()
    assert len(rows) == 4
    assert rows[0].link == "https://hyresratt.example/lagenhet/1/"
    assert rows[2].link is None and rows[3].link is None


def test_age_text_agrees_with_a_regex_reading_of_every_page(spark, data_root):
    import html as htmllib
    import os
    import re

    import pyarrow.parquet as pq

    from tablewise.functions.listings import AGE_MARKER
    from tablewise.plans.listings import details_from_pages
    from tablewise.sources.tables import read_table

    mid = os.path.join(data_root, "sf0.01")
    pages = pq.read_table(os.path.join(mid, "detail_pages.parquet"),
                          columns=["fetch_id", "http_status", "html"]).to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()].drop_duplicates("fetch_id")
    hidden = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)

    def age_text(page):
        text = htmllib.unescape(re.sub(r"<[^>]+>", "", hidden.sub("", page)))
        i = text.find(AGE_MARKER)
        return None if i < 0 else text[i + len(AGE_MARKER):i + len(AGE_MARKER) + 2]

    want = {f: age_text(h) for f, h in zip(pages.fetch_id, pages.html)}
    got = {r.fetch_id: (r.age_text, r.reason) for r in
           details_from_pages(read_table(spark, mid, "detail_pages")).select("fetch_id", "age_text", "reason").collect()}
    assert set(got) == set(want)
    for fetch_id, (text, reason) in got.items():
        if reason == "no_age":
            assert want[fetch_id] is None
        else:
            assert text == want[fetch_id]


def test_card_counts_agree_with_a_regex_reading_of_every_page(spark, data_root):
    import os
    import re

    import pyarrow.parquet as pq

    from tablewise.plans.listings import cards_from_pages
    from tablewise.sources.tables import read_table

    mid = os.path.join(data_root, "sf0.01")
    pages = pq.read_table(os.path.join(mid, "index_pages.parquet"), columns=["page_id", "html"]).to_pandas()
    pages = pages.drop_duplicates("page_id")
    hidden = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)
    div_class = re.compile(r"<div\b[^>]*\bclass\s*=\s*[\"']([^\"']*)[\"']", re.I)

    def n_cards(page):
        return sum("m-apartment-card" in c.split() for c in div_class.findall(hidden.sub("", page)))

    want = {p: n_cards(h) for p, h in zip(pages.page_id, pages.html)}
    counts = cards_from_pages(read_table(spark, mid, "index_pages")).groupBy("page_id").count().collect()
    got = {r.page_id: r["count"] for r in counts}
    assert {p: n for p, n in want.items() if n} == got


def test_queue_rank_agrees_with_a_strptime_loop_on_every_page(spark, data_root):
    import datetime as dt
    import html as htmllib
    import os
    import re

    import pyarrow.parquet as pq

    from tablewise.plans.listings import details_from_pages
    from tablewise.sources.tables import read_table

    mid = os.path.join(data_root, "sf0.01")
    pages = pq.read_table(os.path.join(mid, "detail_pages.parquet"),
                          columns=["fetch_id", "http_status", "html"]).to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()].drop_duplicates("fetch_id")
    hidden = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)
    box = re.compile(r"<div\b[^>]*\bid=\"statistik-box\"[^>]*\bclass=\"box secondary\"[^>]*>(.*?)</div>", re.S)
    cutoff = dt.datetime(2012, 2, 6)

    def rank(page):
        m = box.search(hidden.sub("", page))
        if m is None:
            return ("no_queue_box", None)
        text = htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(1)))
        i = text.find("2")
        if i < 0:
            return ("no_queue_dates", None)
        for pos, token in enumerate(text[i:i + 32].split(), start=1):
            try:
                if dt.datetime.strptime(token, "%Y-%m-%d") >= cutoff:
                    return (None, pos)
            except ValueError:
                return ("bad_queue_date", None)
        return (None, 4)

    want = {f: rank(h) for f, h in zip(pages.fetch_id, pages.html)}
    rows = details_from_pages(read_table(spark, mid, "detail_pages")).select(
        "fetch_id", "reason", "queue_rank").collect()
    checked = 0
    for r in rows:
        if r.reason in ("no_age", "bad_age", "no_rent", "no_size"):
            continue
        assert (r.reason, r.queue_rank) == want[r.fetch_id], r.fetch_id
        checked += 1
    assert checked > 0.8 * len(rows)


def test_rent_and_size_agree_with_a_regex_reading_of_every_page(spark, data_root):
    import html as htmllib
    import os
    import re

    import pyarrow.parquet as pq

    from tablewise.plans.listings import details_from_pages
    from tablewise.sources.tables import read_table

    mid = os.path.join(data_root, "sf0.01")
    pages = pq.read_table(os.path.join(mid, "detail_pages.parquet"),
                          columns=["fetch_id", "http_status", "html"]).to_pandas()
    pages = pages[(pages.http_status == 200) & pages.html.notna()].drop_duplicates("fetch_id")
    hidden = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)
    facts = re.compile(r"<div\b[^>]*\bclass=\"col33\"[^>]*>\s*<div\b[^>]*\bclass=\"inner\"[^>]*>(.*?)</div>", re.S)

    def field(text, unit, width):
        i = text.find(unit)
        return None if i < 0 else text[max(i - width, 0):i + len(unit)]

    def fields(page):
        m = facts.search(hidden.sub("", page))
        if m is None:
            return (None, None)
        text = htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(1)))
        return (field(text, "kr/mån", 5), field(text, "kvm", 3))

    want = {f: fields(h) for f, h in zip(pages.fetch_id, pages.html)}
    rows = details_from_pages(read_table(spark, mid, "detail_pages")).select(
        "fetch_id", "reason", "rent", "size").collect()
    for r in rows:
        if r.reason in ("no_age", "bad_age"):
            continue
        rent, size = want[r.fetch_id]
        assert r.rent == rent, r.fetch_id
        if r.reason != "no_rent":
            assert r.size == size, r.fetch_id


def test_malformed_markup_is_read_as_browsers_do():
    from tablewise.operators.html import ElementIndex

    def index(page):
        parsed = ElementIndex()
        parsed.feed(page)
        parsed.close()
        return parsed

    assert index('<a href="1" href="2">x</a>').attrs[0]["href"] == "1"
    open_div = index('<div/><b>inside</b></div><i>after</i>')
    assert open_div.last_inside[0] == 1
    closed = index('<p>one<div><b>two</b></p><i>three</i></div>')
    assert closed.last_inside[closed.tags.index("div")] == closed.tags.index("i")
    assert index("<template><script>x</script><div></div></template><p>").tags == ["template", "p"]


def test_markup_in_text_only_elements_is_text():
    """Made-up pages with a card inside each element that holds only text."""
    card = '<div class="m-apartment-card"><a href="/a/">a</a><div class="m-apartment-card__area">A &amp; B</div></div>'
    for tag in ("title", "textarea", "iframe", "xmp", "noembed", "noframes", "script", "style"):
        for start in (f"<{tag}>", f"<{tag.upper()} x='1'>", f"<{tag}/>"):
            page = f"<body>{start}{card}</{tag}>{card}</body>"
            assert html.cards_of(page) == [(1, "A & B", "/a/")], start
    page = html.index_page("<div><textarea>1 &lt; 2 <b>x</b></textarea><xmp>&lt;<i></xmp><script>no</script></div>")
    assert page.text(page.find("div")) == "1 < 2 <b>x</b>&lt;<i>" and page.find("b") is None


def test_large_batches_are_parsed_in_small_parts():
    card = '<div class="m-apartment-card"><a href="/1"><p class="m-apartment-card__area">A</p></a></div>'
    n = 2 * html.PAGES_AT_ONCE + 1
    batch = pa.record_batch({"run_id": range(n), "page_id": range(n), "page_no": [1] * n, "html": [card] * n})
    parts = list(html._card_batches(iter([batch])))
    assert [part.num_rows for part in parts] == [html.PAGES_AT_ONCE, html.PAGES_AT_ONCE, 1]
    assert pa.Table.from_batches(parts)["page_id"].to_pylist() == list(range(n))
