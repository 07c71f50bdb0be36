"""Main-text extraction from made-up pages."""

import time

from ledgerlens.llm.html_text import extract_text, main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style>
<script>var t="</p><p>not text";</script></head><body><header><p>Site name</p></header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site to measure how it is read by everyone.</p></div>
<!-- <p>hidden</p> --><div class="ad">Buy our very fine things today and tomorrow.</div>
<article><h1>A  title &amp; more</h1><p>First&nbsp;paragraph with a <a href="/x">link</a>
and a<br>break.<p>Short.</p><aside>Also read this.</aside><p>5 &lt; 6</p>
<section id="comments"><p>A reader says that this is a very good article.</p></section></article>
<form><p>Your name</p><input name="q"></form><footer>&copy; nobody</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == "A title & more\nFirst paragraph with a link and a break.\nShort.\n5 < 6"


def test_pages_without_an_article_element_go_by_words_and_links():
    words = "word " * 60
    page = (f"<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div><div><p>{words}</p>"
            f"<p>{words}</p></div><div><a href='/p'>Privacy</a></div>")
    assert main_text(page) == "\n".join([words.strip()] * 2)


def test_layout_names_do_not_hide_the_article():
    words = ("word " * 60).strip()
    article = f"<article><header class='entry-header'><h1>A title</h1></header><p>{words}</p><p>Short.</p></article>"
    for around in ("has-sidebar", "elementor-widget", "widget-container", "site no-sidebar", "sidebar-left", "social", "header"):
        assert main_text(f"<div class='{around}'>{article}</div>") == f"A title\n{words}\nShort.", around
    for around in ("has-sidebar", "elementor-widget"):
        assert main_text(f"<div class='{around}'><p>{words}</p></div>") == words
    assert main_text(f"<header class='entry-header'><h1>A title</h1></header><div><p>{words}</p></div>") == f"A title\n{words}"
    assert main_text(f"<form id='page'><main><p>{words}</p></main></form>") == words


def test_page_wide_wrappers_do_not_hide_the_article():
    words = ("word " * 60).strip()
    for around in ("class='comments-open'", "class='ad-free'", "class='page sidebar'"):
        assert main_text(f"<div {around}><article><p>{words}</p><p>Short.</p></article></div>") == f"{words}\nShort."
    for around in ("form", "form id='page' class='search'", "div class='widget social'"):
        page = f"<{around}><nav><a href='/'>Home</a></nav><p>{words}</p><p>{words}</p><footer>&copy; nobody</footer></{around.split()[0]}>"
        assert main_text(page) == f"{words}\n{words}", around
    assert main_text("<div class='cookie-notice'><p>We use cookies on this site.</p></div>") == ""


def test_short_blocks_of_pages_without_an_article_element():
    """Twenty made-up pages: lists, tables and short paragraphs between long ones."""
    words = ("word " * 40).strip()
    for n in range(20):
        short = [" ".join(["item"] * (1 + (n + i) % 4)) for i in range(1 + n % 5)]
        tag = ("li", "td", "p", "dd")[n % 4]
        middle = "".join(f"<{tag}>{text}</{tag}>" for text in short)
        page = f"<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div><div><p>{words}</p>{middle}<p>{words}</p></div><div><a href='/p'>Privacy</a></div>"
        assert main_text(page) == "\n".join([words, *short, words]), n


def test_adverts_and_hidden_text_within_an_article():
    page = ("<article><p>One.<p class='ad'>Buy now.</p><p hidden>Not shown.</p><p>Two <span class='ad'>buy <b>now</b></span>and "
            "<code class='comment'>three</code>.</p><p>Four <i class='ads'>unclosed</p><p>Five.</p></article>")
    assert main_text(page) == "One.\nTwo and three.\nFour\nFive."


def test_stray_end_tags_take_little_time():
    start = time.monotonic()
    page = "<article>" + "<div>" * 20_000 + "text" + "</section></li>" * 40_000
    assert main_text(page) == "text" and time.monotonic() - start < 5


def test_other_articles_and_comments_stay_out():
    words = ("word " * 60).strip()
    page = (f"<article><p>{words}</p></article><div class='related'><article><a href='/b'>Another title</a></article></div>"
            f"<div id='comments'><article><p>{words} says a reader</p></article></div>"
            f"<div hidden><article><p>{words} hidden</p></article></div><div class='sidebar'><p>{words} aside</p></div>")
    assert main_text(page) == words


def test_broken_markup():
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("<article><p>open <b>text</article></div></p>") == "open text"
    assert [b.text for b in text_blocks("a < b <p>c<script>x")] == ["a < b", "c"]


def test_tables_keep_other_columns_and_odd_rows(spark):
    rows = [(1, None, PAGE, "old"), (1, None, PAGE, "old"), (None, "u", None, None), (2, "u", "x" * 300_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.n_chars for r in got.collect())[0] == 0 and got.count() == 4
    assert all(r.n_chars == len(r.text) for r in got.collect())
    assert extract_text(pages.limit(0)).count() == 0
