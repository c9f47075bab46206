"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

import numpy as np
import pytest

from queuelens.llm.main_text import find_dense_spans, extract_main_text
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_by_key

LONG_PARAGRAPH = " ".join(
    ["The river rose overnight and the ferry stayed at its mooring."] * 3
)
READER_COMMENT = "I took that ferry for eleven years and I never once saw the river stand as high as it does now."
MENU = "".join(
    f'<li><a href="/{number}">Section number {number} of this site</a></li>'
    for number in range(9)
)

PAGES = {
    "semantic": (
        f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{margin:0}}</style>
        <script>var t="</p><article>";</script></head><body><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <!-- <p>note</p> --><div class="ad">{LONG_PARAGRAPH}</div><article><header><h1>Flood </h1></header><p><b>{LONG_PARAGRAPH}<br><p>Oh.
        </p><div class="ad-slot">Buy</div><p>A &amp; B&#33;</p><form><p>Sign up</p></form>
        <section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article><aside>{LONG_PARAGRAPH}</aside>
        <div><p>{LONG_PARAGRAPH}</p></div><footer>&copy; Nobody""",
        f"Flood\n{LONG_PARAGRAPH}\nOh.\nA & B!",
    ),
    "nameless containers": (
        f"""<div><div>Daily Ferry</div><ul>{MENU}</ul></div><div><p>We use biscuits.</p></div>
        <div><h2>Flood</h2><p>{LONG_PARAGRAPH}</p><p>Short.</p><p>See <a href="/x">the map</a> too. {LONG_PARAGRAPH}</p></div>
        <div><p>First!</p></div><div>{MENU}</div><div>All rights reserved</div>""",
        f"Flood\n{LONG_PARAGRAPH}\nShort.\nSee the map too. {LONG_PARAGRAPH}",
    ),
    "two surges": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><div>Sale</div><div><p>{LONG_PARAGRAPH}</p></div>",
        f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    ),
    "containers as paragraphs": (
        f"<div><div class=x>Oh.</div><div class=x>{LONG_PARAGRAPH}</div><div class=x>Ah.</div></div><div class=x>Legal</div>",
        f"Oh.\n{LONG_PARAGRAPH}\nAh.",
    ),
    "named content": (
        f'<div id="header">{LONG_PARAGRAPH}</div><div class="postBody"><p>Hi.</p></div><div>{LONG_PARAGRAPH}</div>',
        "Hi.",
    ),
    "article within main": (
        f"<main><article><p>Hi.</p></article><div><p>{LONG_PARAGRAPH}</p></div></main>",
        "Hi.",
    ),
    "page-wide form": (
        '<form><p>Log in</p><div class="with-nav sidebar-wrap"><main>Hi.</main></div></form>',
        "Hi.",
    ),
    "form around the article": (
        f"<form><p>Log in</p><article><h1>Flood</h1><p>{LONG_PARAGRAPH}</p><form>Reply</form></article></form><nav>Home</nav>",
        f"Flood\n{LONG_PARAGRAPH}",
    ),
    "sidebar layout": (
        f"""<div class="page sidebar-left"><div class="sidebar"><article><h1>Also</h1>{READER_COMMENT}</article></div>
        <div class="post"><h1>Flood</h1><p>{LONG_PARAGRAPH}</p></div><div id="comments"><article><h1>Re</h1></article></div>""",
        f"Flood\n{LONG_PARAGRAPH}",
    ),
    "hidden form": (
        "<form hidden><article><h1>Draft</h1></article></form><p>Hi.</p>",
        "Hi.",
    ),
    "unnamed comments and sidebar": (
        f"""<div class=a><p>{READER_COMMENT}</p></div><div class=b><div class=c><h1>Flood</h1><p>{LONG_PARAGRAPH}</p></div>
        <div class=d><div><p>{READER_COMMENT}</p></div><div><p>{READER_COMMENT}</p></div></div></div><div class=e>{READER_COMMENT}</div>""",
        f"Flood\n{LONG_PARAGRAPH}",
    ),
    "article in several containers": (
        f"""<div class=a><h1>Flood</h1><p>{LONG_PARAGRAPH}</p><div><div class=b><p>{READER_COMMENT}</p></div></div></div><div>Sale</div>
        <div class=a><p>{READER_COMMENT}</p></div><div class=c><p>{READER_COMMENT}</p></div>""",
        f"Flood\n{LONG_PARAGRAPH}\n{READER_COMMENT}\n{READER_COMMENT}",
    ),
    "teasers": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><div><article>Also</article><article>More</article></div>",
        LONG_PARAGRAPH,
    ),
    "short article": (
        f'<div class="banner">{LONG_PARAGRAPH}</div><article><p>Hi.</p></article>',
        "Hi.",
    ),
    "inline markup": (
        "<P title='a > b'>un<I>believ</I>able \n\t 1 < 2 &lt;b&gt; 😀</P>",
        "unbelievable 1 < 2 <b> 😀",
    ),
    "implied ends": (
        '<main><p class="notice">Closed<p>Open<ul><li hidden>No<li>Yes</ul></div></main>',
        "Open\nYes",
    ),
    "layout classes": (
        f'<body class="nav-open"><div class="has-sidebar"><p>{LONG_PARAGRAPH}</p></div>',
        LONG_PARAGRAPH,
    ),
    "no markup": ("just  text", "just text"),
    "only furniture": (f"<nav>{MENU}</nav><script>unclosed <p>text", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "very long": (
        "<article>" + "<p><b>word<br>" * 30_000,
        "\n".join(["word"] * 30_000),
    ),
    "endless number": (f"<p>a&#{'9' * 5000};&#xD800;b</p>", "a��b"),
    "deep wrappers": (
        "<form>" * 20_000 + "<article>" + "<h1>a</h1>" * 20_000,
        "\n".join("a" * 20_000),
    ),
    "hostile": ("<a " * 50_000, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGES.items()], "name string, html string"
    )
    return collect_by_key(extract_main_text(pages), "name", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_span_boundaries_follow_text_density():
    lengths = np.array([5, 0, 0, 0, 10, 60, 0, 0, 50, 4, 0, 0, 0, 20, 0, 0, 0, 90])
    assert find_dense_spans(lengths, window=3, surge=70) == [(4, 10), (17, 18)]
    assert find_dense_spans(lengths[:4], window=3, surge=70) == [(0, 1)]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    pages = add_conflicting_columns(
        spark.createDataFrame([("old", "<p>new</p>")] * 2, "text string, html string")
    )
    assert [tuple(row) for row in extract_main_text(pages).collect()] == [
        ("new", *pages.first()[1:])
    ] * 2
