"""Main text of pages whose layout, wrappers and recurring headings are made up for these tests."""

import time

import pytest

from casepanel.llm import html_text

NAV = "<div class='top'>Our site</div><nav><a href='/'>Home</a></nav>"
BODY = "<h1>Title {0}</h1><h2>Summary</h2><p>Short {0}.</p><h2>Details</h2><p>Long {0}.</p>"
TEXT = "Title {0}\n\nSummary\n\nShort {0}.\n\nDetails\n\nLong {0}."


def texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<form id='aspnetForm'><div>{}</div></form>"])
def test_recurring_headings_belong_to_the_article(spark, around):
    pages = [NAV + around.format(BODY.format(i)) + "<footer>(c)</footer>" for i in range(9)]
    assert texts(spark, pages) == [TEXT.format(i) for i in range(9)]


def test_menus_of_a_section_are_nested_templates(spark):
    menus = ["<div><a>Rain</a> | <a>Wind</a></div>", "<div><ul><li><a>Ball</a><li><a>Race</a></ul></div>", "<div><a>Film</a><a>Song</a></div>"]
    pages = [f"{NAV}{menus[i % 3]}<div>{BODY.format(i)}</div>" for i in range(18)]
    assert texts(spark, pages) == [TEXT.format(i) for i in range(18)]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content-sidebar-wrap'><article><p>One</p></article></div>", "One"),
        ("<form><nav><a>Home</a></nav><article><p>One</p></article></form>", "One"),
        ("<article><div class='share-price'>Price 3</div><p id='related-work'>Work</p><div class='share-buttons'>Send</div></article>", "Price 3\n\nWork"),
        ("<article><p>One</p></article><div id='comments'><article class='comment'>Nice</article></div>", "One"),
        ("<ul><li><a>A</a><li><a>B</a><li><a>C</a></ul><div><p>See <a>this</a> text</p></div>", "See this text"),
        ("<p title=it's>a < b &amp; c<br>d</p><p>e <b", "a < b & c d\n\ne"),
        ("<div><p>Only text", "Only text"),
        ("", ""),
    ],
)
def test_pages_without_a_template(page, text):
    assert html_text.main_text(page, frozenset()) == text


def test_broken_markup_takes_linear_time():
    start = time.process_time()
    for part in ("<a ", "<", "<a b=\"", "<a b='\"x", "<div></b></x>", "<article>", "<!-", "&"):
        html_text.main_text(part * 50_000, frozenset())
    assert time.process_time() - start < 20
