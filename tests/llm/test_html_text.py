"""Text of made-up pages, and differencing against a plain longest common subsequence."""

from __future__ import annotations

import os
import random
import re
from functools import lru_cache
from html import unescape

import pytest

from strata.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{a:b}</style><script>var a = "</p><article>no";</script></head>
<body><header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- ad <p>no</p> --><div class="top ad">Buy!</div>
<main><article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>
 line&nbsp;here<br>and on.<p>a &lt; b &#233;<form><input name="x">no</form><aside>no<aside>no</aside>no</aside>
<ul><li>x<li>y</ul><div id="comments"><p>no</p></div></article></main><footer>&copy; no</footer></body></html>"""


def lines(html: str) -> list[str]:
    return [x for _, x in html_text.page_lines(html)]


def test_article_without_furniture():
    assert html_text.page_lines(PAGE) == [(1, x) for x in ("Title & more", "One bold line here and on.", "a < b é", "x", "y")]
    assert html_text.page_lines("<p>cut <b>off</b> &am") == [(0, "cut off &am")]
    assert lines("<p>cut</p><a href='x") == ["cut"]
    assert lines("no markup, 1 < 2") == ["no markup, 1 < 2"]


ARTICLE = "<article><h1>Title</h1><p>One</p><p>Two</p></article>"


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>no</title><body>{ARTICLE}",
        f"<head><meta charset=utf-8><title>no</title>{ARTICLE}",
        f"<ul><li class='nav-item'>no<li class='nav-item'>no</ul>{ARTICLE}",
        f"<p class='ad'>no{ARTICLE}",
        f"<div><span class='ad'>no</div>{ARTICLE}",
        f"<svg/>{ARTICLE}<svg><title>no</title></svg>",
        f"<div class='layout has-sidebar'>{ARTICLE}</div>",
        f"<div id=no-header>{ARTICLE}</div>",
        f"<div class='sidebar'>no{ARTICLE}</div>",
        f"<form action='/'>no<input name=a>{ARTICLE}</form>",
        f"<nav>no{ARTICLE}",
        f"{ARTICLE}<article class='comment'>no, a much longer opinion of a reader</article>",
        f"{ARTICLE}<div id=comments><article>no, a much longer opinion of a reader</article></div>",
        f"<header><h1>no</h1></header>{ARTICLE}<div class='related-links'>no</div><aside><article>no</article></aside>",
        "<article><header><h1>Title</h1></header><p>O<span class=ad>no</span>ne<table><tr><td>Two<aside>no</table></article>",
        "<article><h1>Title</h1><form>no<p>no</form>One<p>Two<button>no</button><script>'</article>no'</script></p></article>",
        "<form><h1>Title</h1><p>One<p>Two</form><footer>no</footer>",
    ],
)
def test_articles_survive_the_markup_around_them(html):
    assert html_text.own_text(html_text.page_lines(html), None) == "Title\nOne\nTwo"


def test_the_article_with_most_text_of_its_own_is_the_main_text():
    offer = "<article><p>Every week the best of our shop, and all of it at half the price.</article>"
    page = lambda own: html_text.page_lines(f"{offer}<article><p>{own}<p>Written by our staff.</article>")
    assert html_text.own_text(page("A short note."), page("Some other note.")) == "A short note.\nWritten by our staff."
    assert html_text.own_text(page("A short note."), None).startswith("Every week")
    page = lambda own: html_text.page_lines(f"{offer}<div><p>{own}<p>Written by our staff.</div>")
    assert html_text.own_text(page("A short note."), page("Some other note.")) == "A short note."


def test_shared_places_are_a_longest_common_subsequence():
    rng = random.Random(2)

    def longest(a: tuple, b: tuple) -> int:
        @lru_cache(None)
        def at(i: int, j: int) -> int:
            if i == len(a) or j == len(b):
                return 0
            return 1 + at(i + 1, j + 1) if a[i] == b[j] else max(at(i + 1, j), at(i, j + 1))

        return at(0, 0)

    for _ in range(200):
        a, b = (tuple(rng.choices("abcde", k=rng.randint(0, 12))) for _ in range(2))
        shared = html_text.shared_places(list(a), list(b))
        rest = iter(b)
        assert len(shared) == longest(a, b) and all(a[i] in rest for i in sorted(shared))


def test_pages_without_article_lose_what_neighbours_share(spark):
    page = lambda own: f"<div>Welcome to the site</div><div>{own}</div><div>Imprint</div>"
    rows = [
        (1, "http://a.org/x/1", page("one")),
        (2, "http://A.org/x/2?q=1", page("two")),
        (3, "http://b.org/x/1", page("three")),
        (4, "http://c.org/", PAGE),
        (5, None, page("five")),
        (6, "http://d.org/", None),
        (7, "http://d.org/", ""),
        (4, "http://c.org/", PAGE),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").coalesce(1)
    got = sorted((r.page_id, r.text) for r in html_text.main_text(df).collect())
    whole = "\n".join(lines(PAGE))
    alone = "Welcome to the site\n{}\nImprint"
    assert got == [(1, "one"), (2, "two"), (3, alone.format("three")), (4, whole), (4, whole), (5, alone.format("five")), (6, ""), (7, "")]
    assert html_text.main_text(df.limit(0)).collect() == []


def test_copies_are_compared_with_the_nearest_page_that_differs(spark):
    page = lambda own: f"<div>Welcome to the site</div><div>{own}</div><div>Imprint</div>"
    rows = [(i, f"http://a.org/{i // 10}/{i}", page("copied" if i < 15 else "other")) for i in range(10, 20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {(r.page_id, r.text) for r in html_text.main_text(df).collect()} == {(i, "copied" if i < 15 else "other") for i in range(10, 20)}


def test_long_pages():
    page = html_text.page_lines("<b>" * 20_000 + "<p class=x>word</i>" * 20_000 + "</div>" * 20_000)
    assert len(page) == 20_000
    assert html_text.own_text(page, page[:-1] + [(0, "end")]) == "word"


def test_sample_pages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.page_texts(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        article = re.search(r"(?s)<article>(.*?)(?:</article>|\Z)", r.html or "")
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article[1]).replace("<br>", " ")) if article else []
        lines = [" ".join(unescape(b).split()) for b in blocks]
        want = "\n".join(x for x in lines if x)
        assert got.pop(r.page_id) == (want, len(want))
    assert not got
