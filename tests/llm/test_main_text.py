"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from basketry.llm.main_text import extract_main_text, main_text

STORY = "The quick brown fox jumps over the lazy dog, and then it rests for a while."
MENU = "<ul>" + "".join(f"<li><a href='/{k}'>Entry {k}</a></li>" for k in range(9)) + "</ul>"


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("just text &amp; more", "just text & more"), ("<p>a<p>b<br>c", "a\nb c"), ("<div><p>x</p></div><p cla", "x"),
    (f"<body><nav>{MENU}</nav><article><h1>T</h1><p><b>{STORY}<br><p>{STORY}&nbsp; x</p></article><footer>&copy;</footer>",
     f"T\n{STORY}\n{STORY} x"),
    (f"<header>Site</header><div class='cookie-notice'>{STORY}</div><main><p>{STORY}</p><form>{STORY}</form>"
     f"<section id='comments'><p>{STORY}</p></section><p>End</p></main>", f"{STORY}\nEnd"),
    (f"<body><div>{MENU}</div><div><p>{STORY}</p><p>{STORY}</p><p>{STORY}</p></div><div><a href=x>More</a></div></body>",
     f"{STORY}\n{STORY}\n{STORY}"),
    (f"<script>var t='</p>';</script><style>p{{}}</style><article><p>{STORY} 1 < 2</p><script>x</script></article>", f"{STORY} 1 < 2"),
    ("<p>" + "word " * 50_000 + "</p>", ("word " * 50_000).strip()), ("<a '" * 3000, ""), ("<" * 5000 + "a", "<" * 4999),
])
def test_pages(html, want):
    assert main_text(html) == want


def test_several_articles_and_thin_parts_of_one():
    teaser = "<article><a href='/x'>Another story to read</a></article>"
    assert main_text(f"<nav>{MENU}</nav><article><p>{STORY}</p><p>{STORY}</p></article><article><p>Short one.</p></article>{teaser}") == (
        f"{STORY}\n{STORY}\nShort one.")
    assert main_text(f"<article><p><b>{STORY * 9}</b></p><p>Yes.</p></article>") == f"{STORY * 9}\nYes."
    page = f"<nav>{MENU}</nav><article><h1>T</h1><div><p>{STORY}</p><p>{STORY}</p><p>Yes.</p></div><div>{MENU}</div><p>{STORY}</p></article>"
    assert main_text(page) == f"T\n{STORY}\n{STORY}\nYes.\n{STORY}"


def test_short_blocks_and_tables_of_an_article_stay():
    rows = "<table><tr><td>Height<td>9 cm<tr><td>Width<td>4 cm</table>"
    assert main_text(f"<article><div><p>{STORY * 3}</p><p>{STORY * 3}</p></div><div>Yes.</div>{rows}<div>{MENU}</div></article>") == (
        f"{STORY * 3}\n{STORY * 3}\nYes.\nHeight\n9 cm\nWidth\n4 cm")


@pytest.mark.parametrize("html", ["<b>" * 100_000 + "</i>" * 100_000, "<b>" * 100_000 + "<li></li>" * 100_000, "<a " * 100_000 + '"', "<a '" * 100_000 + '"'])
def test_broken_pages_take_time_in_proportion_to_their_size(html):
    start = time.process_time()
    assert main_text(html) == ""
    assert time.process_time() - start < 10


@pytest.mark.parametrize("wrapper", ["div class='content no-sidebar'", "div class='page has-banner'", "div class='sidebar'", "div id=widget", "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_asides_keep_the_article(wrapper, inner):
    page = f"<body><{wrapper}><div class='left-sidebar'>Aside</div><{inner}><p>{STORY}</p><p>{STORY}</p></{inner}></{wrapper.split()[0]}>"
    assert main_text(f"{page}<div id='comments' class='comment-list'><article>{STORY * 9}</article></div></body>") == f"{STORY}\n{STORY}"


def test_layout_names_inside_an_article():
    assert main_text(f"<article><p>{STORY}</p><div class='no-sidebar'>Kept</div><div class='share-buttons'>Share</div></article>") == f"{STORY}\nKept"


def test_rows_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "<p>é😀</p>", "u"), (1, "<p>é😀</p>", "u"), (2, None, None)], "page_id long, html string, text string")
    got = extract_main_text(df, "html", df.page_id, df.text.alias("url"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, "u", "é😀", 2), (1, "u", "é😀", 2), (2, None, "", 0)]
    assert extract_main_text(df.limit(0), "html", df.page_id).count() == 0
