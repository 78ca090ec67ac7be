"""Main text of made-up web pages in common layouts."""

from __future__ import annotations

import pytest

from crimelens.llm.page_text import extract_text

BODY = [f"Paragraph {k} tells something new, at some length, about its own subject." for k in range(5)]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in BODY)
MENU = '<nav><a href="/">Home</a> <a href="/b">More</a></nav>'
SIDEBAR = "<p>About us: we write pages about many things, and have done so for years.</p><p>Call us any time.</p>"


def read(spark, pages):
    rows = [(k, url, html) for k, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_text(frame.selectExpr("*", "1 as host", "'x' as path")).orderBy("page_id").collect()]


LAYOUTS = {
    "wrapper named after a sidebar": f'<div class="page has-sidebar">{MENU}<div class="post"><h1>Title</h1>{PARAGRAPHS}</div></div>',
    "page within a form": f'<form id="aspnetForm">{MENU}<div class="post"><h1>Title</h1>{PARAGRAPHS}</div><div class="footer">(c) us</div></form>',
    "headline in an entry header": f'{MENU}<div class="post"><div class="entry-header"><h1>Title</h1></div><div class="body">{PARAGRAPHS}</div></div>',
    "headline in the article's header": f"{MENU}<article><header><h1>Title</h1></header>{PARAGRAPHS}</article><footer>(c) us</footer>",
    "headline outside the text": f'{MENU}<h1>Title</h1><div><div class="text">{PARAGRAPHS}</div></div>',
    "comments below": f'<article><h1>Title</h1>{PARAGRAPHS}<section id="comments"><p>{"I disagree, at great length. " * 30}</p></section></article>',
    "lead and closing section beside the body": (
        f"<main><h1>Title</h1><section><p>{BODY[0]}</p></section><div class='b'>{''.join(f'<p>{t}</p>' for t in BODY[1:4])}</div>"
        f"<section><p>{BODY[4]}</p></section></main>"
    ),
}


@pytest.fixture(scope="module")
def texts(spark):
    pages = [(f"https://host{k}.example/a", f"<html><body>{html}</body></html>") for k, html in enumerate(LAYOUTS.values())]
    return dict(zip(LAYOUTS, read(spark, pages), strict=True))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_give_the_article_with_its_headline(texts, layout):
    assert texts[layout] == "\n".join(["Title", *BODY])


def test_a_sidebar_on_every_page_of_a_host_goes_whatever_its_name(spark):
    def page(k):
        own = "".join(f"<p>Page {k}: {t}</p>" for t in BODY)
        return f'<div class="row"><div class="col-left"><h1>Title {k}</h1>{own}</div><div class="col-right">{SIDEBAR}</div></div>'

    pages = [("http://a.example/x", page(k)) for k in range(6)]
    assert read(spark, pages) == ["\n".join([f"Title {k}", *[f"Page {k}: {t}" for t in BODY]]) for k in range(6)]


def test_odd_pages_have_a_defined_text(spark):
    pages = [
        (None, None), ("http://b.example", ""), ("http://b.example", "<p>If x < 5 the rest &amp; more\n stays</p>"),
        ("http://b.example", "If x < 5 the rest stays"), ("not a url", "<p>kept</p><div class='cut"), ("u", MENU),
        ("http://c.example", f"<p>{'word ' * 200_000}</p>"),
    ]
    got = read(spark, pages)
    assert got[:6] == ["", "", "If x < 5 the rest & more stays", "If x < 5 the rest stays", "kept", ""]
    assert len(got[6]) == 5 * 200_000 - 1


def test_an_empty_table_gives_no_text(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
