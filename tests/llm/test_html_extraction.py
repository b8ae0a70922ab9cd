"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import combinations_with_replacement

import numpy as np

from farelake.llm import queries
from farelake.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    find_best_regions,
    extract_main_text,
    fit_weights,
)
from farelake.llm.html_tokens import TokenKind
from tests.llm.support import run_duckdb, generate_text, table
from tests.support import values

STORY = generate_text(1, 60)
ASIDE = generate_text(2, 200)
MENU = "<ul>" + "<li><a href='/x'>Home page</a></li>" * 8 + "</ul>"

PAGES = {
    None: "",
    "": "",
    "<html><head><title>Title</title></head><body> </body>": "",
    "just 1 < 2 text": "just 1 < 2 text",
    "<P>One <B>bo</B>ld\n\t<i>word</i> <i>more</i>.<p>Two&nbsp;&amp; &#x33; &lt;b&gt;<br>Four": (
        "One bold word more.\nTwo & 3 <b>\nFour"
    ),
    '<script>if (a<b) x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}</style></i></p><!-- no': "yes",
    f"<header>{ASIDE}</header><nav>{MENU}</nav><article><header><h1>Head</h1></header><p>{STORY}</p>"
    f"<div class='ad-slot'>{ASIDE}</div><ul><li>a<li>b</ul><p>End <a href=/>here</a></article><p>{ASIDE[:90]}": (
        f"Head\n{STORY}\na\nb\nEnd here"
    ),
    f"<main><p>{STORY}</p><section id=comments><article><p>{ASIDE}</p></article></section></main>": STORY,
    f"<body class='nav-open'><div class='has-sidebar'><div>{MENU}</div><div><p>{STORY}<p>End.</div>"
    f"<div class=sideBar-widget>{ASIDE}</div><div><div>Imprint and terms</div></div></div>": f"{STORY}\nEnd.",
    f"<form><article><p>{STORY}</p><form><label>Mail</label></form><p hidden>no<p>yes</article></form>": (
        f"{STORY}\nyes"
    ),
    f"<div class=content-sidebar-wrap><article><p>{STORY}</article><div class=sidebar>{ASIDE}</div></div>": STORY,
    f"<article><p>{STORY}</article><div class=comments-wrapper><article><p>{ASIDE}</article></div>": STORY,
    f"<article><p>{STORY}<div class=related-content><article>{ASIDE}</article></div><p>End.": f"{STORY}\nEnd.",
    f"<div class=sidebar-content>{ASIDE}</div><div><p>{STORY}</div>": STORY,
    f"<article><p>{STORY}<h2 id=market-share>Market share</h2><p>End.</article>": f"{STORY}\nMarket share\nEnd.",
    "<article>first one</article><article>other one</article>": "first one",
    "<div>" * 5000 + "<p>word</p>" * 5000: "\n".join(["word"] * 5000),
}


def test_find_best_regions_matches_brute_force():
    rng = np.random.default_rng(0)
    weights = np.array(
        [[DEFAULT_WEIGHTS[kind] for kind in TokenKind], [1, 1, -1, -2, -3, -1, -1]]
    )
    for _ in range(50):
        counts = rng.integers(0, 3, (9, len(TokenKind))) * [8, 1, 1, 1, 1, 1, 1]

        for row, best_region in zip(weights, zip(*find_best_regions(counts, weights))):
            scores = {
                (first, last): counts[first, :2] @ row[:2]
                + counts[first + 1 : last + 1].sum(axis=0) @ row
                for first, last in combinations_with_replacement(range(9), 2)
            }
            assert scores[best_region] == max(scores.values())


def test_handles_malformed_html_boilerplate_and_duplicate_pages(spark):
    pages = table(
        spark, [(page_html, 1) for page_html in PAGES] * 2, "html string, text int"
    )

    actual = values(extract_main_text(pages))

    assert len(actual) == 2 * len(PAGES)
    for page_html, text in actual:
        assert text == PAGES[page_html]
    assert fit_weights(pages.limit(0)) == DEFAULT_WEIGHTS
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_fitted_weights_outperform_defaults_on_held_out_page(spark):
    def make_page(seed: int) -> tuple[str, str]:
        return (
            f"<div><p>{generate_text(seed, 80)}</p></div><div>{generate_text(-seed - 99, 25)}</div>",
            generate_text(seed, 80),
        )

    train_df = table(
        spark,
        [*map(make_page, range(5)), (None, "x"), ("<p>x", None)],
        "html string, label string",
    )
    test_df = table(spark, [make_page(9)], "html string, label string")

    weights = fit_weights(train_df, main_text="label")

    assert values(extract_main_text(test_df), "text") != values(test_df, "label")
    assert values(extract_main_text(test_df, weights), "text") == values(
        test_df, "label"
    )


def test_page_texts_query_returns_exact_article_text(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, texts))

    pages = run_duckdb(
        sample_dir, "SELECT page_id, url, html FROM pages ORDER BY page_id"
    ).fetchall()

    expected = [
        (page_id, url, extract_article(page_html), len(extract_article(page_html)))
        for page_id, url, page_html in pages
    ]
    assert values(queries.page_texts(spark, sample_dir)) == expected
