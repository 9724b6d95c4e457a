"""Tests for main-text extraction from synthetic pages, including deliberately malformed HTML."""

import time

import pytest

from tallymill.llm.html_text import extract_main_text, main_text
from tests.llm.by_hand import generate_random_text
from tests.support import to_multiset, get_physical_plan, table

FIRST = generate_random_text(1, 60)
SECOND = generate_random_text(2, 50)
CHATTER = generate_random_text(3, 200)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 8 + "</ul>"

LAYOUTS = {
    "semantic": f"<head><title>T</title></head><header>Site</header><nav>{MENU_HTML}</nav>"
    f"<div>{CHATTER}</div><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside><footer>c</footer>",
    "named": f"<div id=site-header>Site</div><div class='page has-sidebar'><div>{ARTICLE_HTML}</div>"
    f"<div class='Sidebar'>{CHATTER}</div><div id='comments'><p>{CHATTER}</p></div></div>"
    f"<div class='cookie-notice'>{CHATTER}</div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>Buy this fine thing now</div><div>{ARTICLE_HTML}</div>"
    f"<div><div>Ann</div><div>Nice story, thank you.</div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><table><tr><td>Imprint</table>",
    "interrupted": f"<main><article><header><h1>Title</h1></header><div><p>{FIRST}</p></div>"
    f"<div class=ad>{CHATTER}</div><form><label>Mail</label></form><div><div>Yes.</div></div>"
    f"<p>{SECOND}<p class=promo>Buy<p>End.<article>{CHATTER}</article></article>"
    "<article><p>A teaser.</p></article></main>",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "scripts": f"<script>var p='</p><article>{CHATTER}';</script><STYLE>p{{}}</STYLE>"
    f"<!-- <p>{CHATTER} --><div hidden>{CHATTER}</div><svg/>{ARTICLE_HTML}<script>cut off {CHATTER}",
    "unclosed": f"<article><h1>Title</h1><p><b>{FIRST}<br><p>Yes.</b></i><p>{SECOND}<p>End.<a hr",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize("longest", [1_000, 100_000])
@pytest.mark.parametrize(
    "around, part", [("main", "section"), ("div", "section"), ("div", "div")]
)
def test_long_paragraph_does_not_exclude_sibling_sections(around, part, longest):
    opening = "a" * 400
    middle = "b" * longest
    closing = "c" * 400
    sections = [
        f"<h1>Title</h1><p>{opening}</p>",
        f"<p>{middle}</p>",
        f"<p>{closing}</p>",
    ]
    body = "".join(f"<{part}>{section}</{part}>" for section in sections)
    page = f"<div>Buy now</div><{around}>{body}</{around}><div>Imprint</div>"
    assert main_text(page).split("\n") == ["Title", opening, middle, closing]


def test_keeps_short_main_sections_and_drops_content_after_article():
    sections = [
        f"<h1>Title</h1>{MENU_HTML}",
        f"<div><p>{CHATTER}</p></div>",
        "<p>End.</p>",
    ]
    body = "".join(f"<section>{section}</section>" for section in sections)
    assert main_text(f"<main>{body}</main>") == f"Title\n{CHATTER}\nEnd."
    assert (
        main_text(f"<main><article>{ARTICLE_HTML}</article><div>Buy now</div></main>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p title='a > b'> 1 <\n2 &amp;amp; caf&eacute;&#33; &lt;b&gt; </p>",
            "1 < 2 &amp; café! <b>",
        ),
        ("<p>un<b>broken</b> <a href=x>link</a><br>next</p>", "unbroken link\nnext"),
        ("no markup", "no markup"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        (f"<nav>{MENU_HTML}</nav><footer>Only furniture</footer>", ""),
    ],
)
def test_decodes_html_entities_and_normalizes_whitespace(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<div>", "<b></i>", "<!--", "<p>x", "&#"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_text_for_every_row_without_shuffle(spark):
    long_html = "<p>Año uno</p>" * 100_000
    rows = [
        (1, None, "x"),
        (None, "", "x"),
        (3, long_html, "x"),
        *[(4, LAYOUTS["named"], None)] * 2,
    ]
    pages_df = table(spark, "page_id INT, html STRING, text STRING", rows)
    extracted_df = extract_main_text(pages_df)
    assert to_multiset(extracted_df) == to_multiset(
        [(1, "", 0), (None, "", 0), (3, "\n".join(["Año uno"] * 100_000), 799_999)]
        + [(4, EXPECTED_TEXT, len(EXPECTED_TEXT))] * 2
    )
    assert (
        "Exchange" not in get_physical_plan(extracted_df)
        and extract_main_text(pages_df.limit(0)).count() == 0
    )
