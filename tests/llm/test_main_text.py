"""Tests for main text extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leeway.llm.main_text import (
    Weights,
    max_sum_region,
    extract_main_text,
    fit_weights,
    main_text,
)
from leeway.llm.queries import load
from leeway.session import create_small_dataframe
from tests.llm.corpus import has_clashing_columns, prose, with_conflicting_columns
from tests.support import assert_same_rows

TITLE = "Fish & chips"
FIRST = prose(1, 70)
SECOND = prose(2, 50)
COMMENT = prose(3, 40)
ARTICLE = f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."
BODY = f"<h1>Fish &amp; chips</h1>\n<p>{FIRST}</p><p>{SECOND}<p>End.</p>"
LINKS = "<ul>" + "<li><a href='/x?a>b'>Some page</a>" * 6 + "</ul>"
HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x='<p>no</p>'</script></head>"
HTML_FRAGMENTS = '< > </ /> = " & &# ; <!-- --> x a p li nav article main h1 script <p> </p> <nav> <article> <b> </b>'

LAYOUTS = {
    "semantic": f"""{HEAD}<body><header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <div><p>{COMMENT}</p><p>{COMMENT}</p></div></main><aside><p>{COMMENT}</p></aside><footer>&copy; Us</footer>""",
    "named": f"""{HEAD}<body class="has-sidebar"><div class="cookieBanner"><p>{COMMENT}</p></div>
        <div id=menu>{LINKS}</div>
        <div class="with-sidebar"><div class="post">{BODY}</div><div id="sidebar">{prose(4, 20)}</div></div>
        <div class="site-footer">{prose(5, 20)}</div>""",
    "unnamed": f"""{HEAD}<body><div class=c1><div>{LINKS}</div></div><div class=c2>Buy this now</div>
        <div class=c3>{BODY}</div><div class=c4><div>{LINKS}</div><div>All rights are reserved by us</div></div>""",
    "named after its neighbours": f"""<div>{LINKS}</div><h1>Fish &amp; chips</h1>
        <div class="text-with-sidebar no-ads"><p>{FIRST}<p class=hasComments>{SECOND}<p>End.</div>
        <div class="sidebar-with-text">{COMMENT}</div>""",
    "tagged": f"""<article class="post tag-social category-cookies">{BODY}</article><div id=comments>"""
    + f"<p>{COMMENT}</p>" * 8,
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</tr><tr><td><a href=/>Imprint</a></table>",
    "interrupted": f"""<ARTICLE><header><H1>Fish &#38; <i>chi</i>ps</H1></header><p>{FIRST}</p>
        <div class="ad">{COMMENT}</div>
        <!-- <p>no</p> --><form><label>Mail</label></form><p hidden>No</p><div>{SECOND}</div><ul><li>End.</ul>
        <article><p>{COMMENT}</p></article></ARTICLE>""",
    "unnamed comments": f"<main><div class=a>{BODY}</div><div class=b>"
    + f"<div class=c><span>Kim</span><p>{COMMENT}</p></div>" * 8,
    "headed comments": f"<article>{BODY}<div>\n<h3>Comments (1)</h3><p>{COMMENT}</p></div></article>",
    "sections": f"""<div>{LINKS}</div><div><h1>Fish &amp; chips</h1><div class=s>{FIRST}</div>
        <div class=s>{SECOND}</div><div class=s>End.</div></div><div>All rights are reserved by us</div>""",
    "many comments": f"<div>{BODY}</div><section id='comments'>"
    + f"<article><p>{COMMENT}</p></article>" * 30,
    "wrapped in a form": f"<body><form><div>{LINKS}</div><div>{BODY}</div></form>",
    "line breaks": f"<div>{LINKS}</div><div><b>Fish &amp;\n\t chips</b><br>{FIRST}<br><br>{SECOND}<br/>End.</div>",
}


@pytest.fixture(scope="module")
def learned(spark, small) -> Weights:
    return fit_weights(load(spark, small, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_sum_region_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[index] for index in max_sum_region(scores)) == max_sum


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, learned):
    assert (
        main_text(LAYOUTS[layout], learned)
        == main_text(LAYOUTS[layout], Weights())
        == ARTICLE
    )


def test_only_tags_have_negative_scores(learned):
    assert learned.counts
    assert all(
        (learned.score(zone, kind) < 0) == kind.startswith("<")
        for zone, kind in learned.counts
    )


def test_training_on_labelled_pages_resolves_ambiguous_markup(spark):
    def make_page(seed: int) -> tuple[str, str]:
        first, second, comment = (prose(seed + offset, 100) for offset in (0, 100, 200))
        return (
            f"<div class=a><p>{first}<p>{second}</div><div class=b><p>{comment}</div>",
            f"{first}\n{second}",
        )

    labelled_df = create_small_dataframe(
        spark, map(make_page, range(40)), "html string, main_text string"
    )
    weights, (html, text) = fit_weights(labelled_df, max_pages=25), make_page(50)
    assert main_text(html, weights) == text != main_text(html, Weights())
    assert weights.counts["core", "paragraph"] == (25 * 200, 25 * 200)


@pytest.mark.parametrize(
    "part",
    [
        f'<section id="related-work"><p>{SECOND}</p><div class="ad-slot"><p>{COMMENT}</p></div></section>',
        f'<table class="side-by-side"><tr><td>{SECOND}</table><div class="related-reading">{LINKS}</div>',
        f'<p><span class="searchTerm">{SECOND}</span></p><div id=comments><p class="comment-by-kim">{COMMENT}</div>',
    ],
    ids=["section", "table", "inline"],
)
def test_keeps_article_text_with_boilerplate_keyword_in_class_or_id(part, learned):
    html = f"<nav>{LINKS}</nav><article><h1>Fish &amp; chips</h1><p>{FIRST}</p>{part}<p>End.</p></article>"
    assert main_text(html, learned) == main_text(html, Weights()) == ARTICLE


def test_training_on_labelled_pages_resolves_class_names_within_article(spark):
    html = f"""<article><h1>Fish &amp; chips</h1><p>{FIRST}</p><p class="notice">{SECOND}</p>
        <p class="sponsor-message">{COMMENT}</p><p>End.</p></article>"""
    weights = fit_weights(
        create_small_dataframe(
            spark, [(html, ARTICLE)], "html string, main_text string"
        )
    )
    assert main_text(html, weights) == ARTICLE != main_text(html, Weights())


def test_training_on_unlabelled_pages_excludes_ads_within_article(spark):
    weights = fit_weights(
        create_small_dataframe(spark, [(LAYOUTS["interrupted"],)] * 5, "html string")
    )
    assert main_text(LAYOUTS["interrupted"], weights) == ARTICLE


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", *HTML_FRAGMENTS.split()])))
def test_malformed_html_yields_whitespace_normalised_lines(fragments):
    text = main_text("".join(fragments), Weights())
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    lines = [prose(seed, 10) for seed in range(20_000)]
    cases = [
        *[(None, ""), ("", ""), ("<p> </p>", ""), ("1 < 2, plainly", "1 < 2, plainly")],
        *[
            ("<p>twin", "twin"),
            ("<p>twin", "twin"),
            ("<p>cut <a href='", "cut"),
            ("<p>a<script>never closed", "a"),
        ],
        (f"<p>&#{'9' * 5000};&#00065;&lt;b&gt;", "�A<b>"),
        ("<article>" + "".join(f"<div><b>{line}" for line in lines), "\n".join(lines)),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(
            spark, [(html, "old") for html, _ in cases], "html string, text string"
        )
    )
    actual = extract_main_text(pages, fit_weights(pages)).collect()
    assert_same_rows([(row.html, row.text) for row in actual], cases)
    assert all(map(has_clashing_columns, actual))


def test_empty_input_returns_no_rows(spark):
    pages = create_small_dataframe(spark, [], "html string")
    assert extract_main_text(pages, fit_weights(pages)).collect() == []
