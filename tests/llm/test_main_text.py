"""The main text of small pages. All pages are made up for the tests."""

import time

import pytest

from encore.llm.main_text import main_text, main_texts

LONG = "A long sentence, written for readers; it goes on and on. " * 4
PARAGRAPH = LONG.strip()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), (" \n", ""), ("just text &amp; more", "just text & more"), ("a < b and c", "a < b and c"),
    ("<p>one<p>two &lt;b&gt; &#233;&nbsp;\n x<br>y", "one\ntwo <b> é x y"),
    (f"<article><h1>Title</h1><p><b>{LONG}<br><p>Short.</p><ul><li>item<li>other</ul></article>", f"Title\n{PARAGRAPH}\nShort.\nitem\nother"),
    ("<article class='post comments-open'><header>Head</header><table><tr><td>1<td>2</table></article>", "Head\n1\n2"),
    (f"<div class='x'><h2>Title</h2><p>{LONG}</p></div><div>Buy now</div>", f"Title\n{PARAGRAPH}"),
    ("<p>never closed <a href=\"x>link</a> text", "never closed link text"),
    ("<p>shown<!-- hidden <p>too</p> --> here<script>var t = '</p>';</script></p>", "shown here"),
    ("<article><p>one <span class=ad>two <span>three</span> four</span> five</p></article>", "one five"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("other", [
    "<nav><ul><li><a href=/a>Home</a></li></ul></nav>", "<header><p>Site name.</p></header>", "<footer>All rights, all wrongs.</footer>",
    "<aside><p>Aside, at length.</p></aside>", "<div class='cookie-notice'><p>We use cookies. Really.</p></div>",
    f"<section id=comments><p>{LONG}</p></section>", f"<div class='top ad'>{LONG}</div>", "<form><p>Your name:</p><input></form>",
    "<style>p { margin: 0 }</style>", "<div role=navigation>More, more.</div>", "<!-- note -->", "<p class=copyright>&copy; us.</p>"])
@pytest.mark.parametrize("article", ["<article><h1>T</h1><p>{}</p>{}</article>", "<main><h1>T</h1><p>{}</p></main>{}",
                                     "{1}<div id=content><h1>T</h1><p>{0}</p></div>", "{1}<article><h1>T</h1><p>{0}</p></article>"])
def test_what_surrounds_an_article_is_left_out(other, article):
    if "</header>" in other and article.endswith("{}</article>"):
        pytest.skip("a header within the article belongs to it")
    page = f"<!DOCTYPE html><html><head><title>t</title></head><body>{article.format(LONG, other)}</body></html>"
    assert main_text(page) == f"T\n{PARAGRAPH}"


@pytest.mark.parametrize("html", ["<div>" * 40_000 + "x", "<b>" * 40_000 + "</i>" * 40_000, '<a href="q' * 40_000, "<!--" * 40_000, "<" * 40_000,
                                  "<div></p>" * 40_000, "<span class=ad>" * 20_000 + "<p>x" * 20_000, "<p>" + "word, " * 400_000])
def test_long_broken_pages_take_little_time(html):
    start = time.process_time()
    main_text(html)
    assert time.process_time() - start < 20


def test_every_page_has_a_row(spark):
    rows = [(1, "u", "<p>é🎉</p>", 5, "x"), (1, "u", "<p>é🎉</p>", 5, "x"), (2, None, None, 5, "x"), (None, "v", "", None, None)]
    schema = "page_id long, url string, html string, n_chars long, row string"
    found = main_texts(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", "é🎉", 2)] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert main_texts(spark.createDataFrame([], schema)).collect() == []
