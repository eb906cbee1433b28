"""Article text of made-up pages."""

import pytest

from tablewise.llm import page_text

ARTICLE = "<article><h1>A &amp; B</h1><p>One\n two&nbsp;<b>three</b>.<br>Four<p>Five &lt;six&gt;</article>"


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("plain words", "plain words"),
    (f"<html><head><title>T</title></head><body><nav><a>Home</a></nav>{ARTICLE}<footer>&copy;</footer>",
     "A & B\nOne two three. Four\nFive <six>"),
    ("<body><header><h1>Site</h1></header><div class='side-bar sidebar'>x</div><div id=story>Text <i>it</i>.</div>", "Text it."),
    ("<p>a<script>var x='</p><p>no';</script>b</p><!-- <p>c</p> --><style>p{}</style><p>d", "ab\nd"),
    ("<article><header><h1>Title</h1></header><p>x</p><div class=comments>me too</div><form>mail</form></article>", "Title\nx"),
    ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one\ntwo\na\nb"),
    ("<article><p>cut off</p><p cla", "cut off"),
    ("<p title='a > b'>5 < 6 &eacute;&#233;&unknown;</p>", "5 < 6 éé&unknown;"),
    ("<article>one<div><article>two</article></div>three</article><p>out", "one\ntwo\nthree"),
])
def test_main_text(page, text):
    assert page_text.main_text(page) == text


def test_site_template_goes(spark):
    rows = [(i, f"https://Shop.example:80/{i}", f"<div>Free delivery <b>today</b></div><div><p>Item {i}</p></div>") for i in range(6)]
    rows += [(10, "https://other.example/", rows[0][2]), (11, None, rows[0][2]), (12, "https://shop.example/x", None), (None, "u", "x")]
    pages = spark.createDataFrame([(*row, 0) for row in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    whole = "Free delivery today\nItem 0"
    assert found == {**{i: f"Item {i}" for i in range(6)}, 10: whole, 11: whole, 12: "", None: "x"}


def test_copies_make_no_template(spark):
    """A made-up host, most of whose pages hold one article."""
    offer = "<div>Free delivery</div>"
    texts = ["One story"] * 8 + [f"Story {i}" for i in range(4)]
    rows = [(i, "https://news.example/", f"<html><body><p>Page {i}</p><article>{offer}<div><p>{text}</p></div></article></body></html>")
            for i, text in enumerate(texts)]
    rows += [(20 + i, "https://small.example/", "<html><body><div>Only page</div></body></html>") for i in range(5)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**dict(enumerate(texts)), **{20 + i: "Only page" for i in range(5)}}


def test_empty_table(spark):
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
