"""Main texts of made-up pages, with and without the template of their host."""

from __future__ import annotations

import html
import time

import pytest

from swellgrade.llm import page_text

PAGES = "page_id long, url string, html string, host string"


def test_articles_without_the_page_around_them():
    page = lambda text: (
        f"<html><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class='content'><h1>T &amp; t</h1><p>{html.escape(text)}<br>more and more text"
        "<script>var x='<p>no</p>'</script></div><div class='comments'><p>Reader</p></div><aside>Side</aside><form><p>Mail</form><footer>End</footer>"
    )
    found = [page_text.article_text(source) for source in (page("a < b"), page("c  d"), "", "<p>bare &lt;")]
    assert found == ["T & t\n\na < b more and more text", "T & t\n\nc d more and more text", "", "bare <"]


def test_articles_that_span_containers_stay_whole():
    source = (
        f"<body><nav>Menu</nav><div id=content><p>{'start ' * 4}</p><div id=body><p>{'middle ' * 9}</p></div>"
        f"<table><tr><td>{'cell ' * 30}</table><p>end</div><div class=ads>Buy</div></body>"
    )
    assert page_text.article_text(source).split("\n\n") == [" ".join([word] * n) for word, n in [("start", 4), ("middle", 9), ("cell", 30), ("end", 1)]]


@pytest.mark.parametrize(
    "source",
    [
        '<div class="wrap has-sidebar"><article><p>Waves</p></article></div>',
        '<div class="sidebar"><article><p>Waves</p></article></div>',
        '<article class="post no-comments"><p>Waves</p></article>',
        '<form id="page"><div><p>Waves</p></div><nav>Menu</nav></form>',
        '<article><p class="advert">Buy</p><p>Waves</p><p class="cookie-notice">Cookies</p><div class="comments"><p>I like waves too, and very much so</p></div></article>',
        '<article><p title="x>Waves</p></article>',
        "<body><article><p>Waves</article></body></html><div class=social>Share</div>",
    ],
)
def test_names_never_remove_the_article(source):
    assert page_text.article_text(source) == "Waves"


def site(spark, hosts=("a.test",), pages=5):
    """Pages without article elements or telling names: a slogan on each, an article that a few share, the rest their own."""
    shared = "A passage that two of the pages quote, word by word."
    rows = []
    for host in hosts:
        for i in range(pages):
            quote = f"<p>{shared}</p>" if i < 2 else ""
            own = f"Report {i} of {host}: waves of {i} metres and a light wind from the west."
            rows.append((len(rows), f"http://{host}/{i}", f"<div class=x><p>Surf more, work less</p></div><div class=y><p>{own}</p>{quote}</div>", "clash"))
    return spark.createDataFrame(rows, PAGES)


def test_the_template_of_a_host_removes_what_its_pages_share(spark):
    found = {row["page_id"]: row["text"] for row in page_text.main_texts(site(spark)).collect()}
    assert len(found) == 5
    assert all(text.startswith(f"Report {i} of a.test") for i, text in found.items())
    assert found[1].endswith("word by word.")
    # Without other pages nothing tells the slogan from the article.
    alone = page_text.main_texts(site(spark, pages=1)).first()["text"]
    assert alone.startswith("Surf more, work less\n\nReport 0")


def test_copies_of_a_page_keep_their_article(spark):
    rows = [(i, "http://a.test/", "<div><p>One report, many times over</p></div>", "") for i in range(6)]
    assert {row["text"] for row in page_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()} == {"One report, many times over"}


def test_articles_lie_where_most_of_their_host_do(spark):
    """A short article is found beside a long teaser, since the host's other pages tell which element is the article."""
    page = lambda i: (i, f"http://a.test/{i}", f"<main class=post><p>{'wind ' * (1 if i == 0 else 40)}</p></main><article class=teaser><p>Read {i} next week</p></article>", "")
    found = {row["page_id"]: row["text"] for row in page_text.main_texts(spark.createDataFrame([page(i) for i in range(5)], PAGES)).collect()}
    assert found[0] == "wind"


def test_odd_pages(spark):
    rows = [(1, None, None, ""), (2, None, "", ""), (2, None, "", ""), (3, "http://a.test/", "<p>Only", ""), (None, "x", "<<>>&amp;", "")]
    found = page_text.main_texts(spark.createDataFrame(rows, PAGES))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((row["page_id"] or 0, row["text"]) for row in found.collect()) == [(0, "<<>>&"), (1, ""), (2, ""), (2, ""), (3, "Only")]
    assert page_text.main_texts(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("part", ['<div class="a" ', "<div>", "<p title=\"x>text", "</div>", "<!--", "<a href='", "&amp;<"])
def test_large_broken_pages_end_soon(part):
    started = time.perf_counter()
    page_text.article_text('"' + part * (2_000_000 // len(part)))
    assert time.perf_counter() - started < 20
