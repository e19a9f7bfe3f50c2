"""Tests for extracting the main text from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import pytest

from shardshift.llm import queries
from shardshift.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from shardshift.llm.min_cut import find_source_side
from tests.llm.corpus import with_conflicting_columns, split_words
from tests.support import assert_rows, create_df, read_records

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields had become a wide brown lake."
SECOND_PARAGRAPH = "Farmers moved their animals uphill while volunteers filled sandbags beside the old mill."
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>"
BODY_HTML = f"<h1>Flood</h1>{PARAGRAPHS_HTML}"
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Yes {SECOND_PARAGRAPH}"
BOILERPLATE_TEXT = "This long and friendly sentence is no part of the article, although it reads just like one."
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>All the latest news</a></ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY_HTML}</article><p>{BOILERPLATE_TEXT}</p>
        </main><aside><article><p>{BOILERPLATE_TEXT}</p></article></aside><footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post-body">{BODY_HTML}</div>
        <div class="sidebar-content"><p>{BOILERPLATE_TEXT}</div>
        <div id=comments>{f"<article><p>{BOILERPLATE_TEXT}</article>" * 9}</div>""",
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div><a href=x>{BOILERPLATE_TEXT}</a></div><div>&copy; 2020 Site</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>Contact us</table>",
    "form around all": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML}</div></form>",
    "wrapper": f"<div class='content-sidebar-wrap'><main>{BODY_HTML}</main><div class=sidebar>{BOILERPLATE_TEXT}</div></div>",
    "interrupted": f"""<article class="post tag-social"><header><h1>Flood</h1><p>By someone</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">{BOILERPLATE_TEXT}</div><p>Yes</p><p hidden>{BOILERPLATE_TEXT}</p>
        <form><p>{BOILERPLATE_TEXT}<button>Go</button></form>
        <script>let p = "</p><p>{BOILERPLATE_TEXT}";</script><style>p {{}}</style><!-- {BOILERPLATE_TEXT} --><p>{SECOND_PARAGRAPH}
        <footer>{BOILERPLATE_TEXT}</footer></article>""",
    "unnamed comments": f"<article>{BODY_HTML}<section>{f'<article><p>{BOILERPLATE_TEXT}</article>' * 9}</section></article>",
    "unnamed teasers": f"<article>{BODY_HTML}</article><div><article><h2>Next</h2><p>{BOILERPLATE_TEXT}</article></div>",
    "body in its own article": f"<article><h1>Flood</h1><article><p>{FIRST_PARAGRAPH}<p>Yes<p>{SECOND_PARAGRAPH}</article></article>",
    "controls left open": f"<form><button>Go</form><nav><select><option>One</nav><svg><g>x</svg><div>{BODY_HTML}</div>",
    "cut off": f"<title>{BOILERPLATE_TEXT}</title></div>{BODY_HTML}<a href='/never",
    "headline in a named header": f"<div class=post><div class=post-header><h1>Flood</h1></div>{PARAGRAPHS_HTML}</div>",
    "headline deep in a header": f"<article><header><div><h1>Flood</h1></div><p>By me</header>{PARAGRAPHS_HTML}</article>",
    "two headers": f"<div id=main><header><h1>Site</h1></header><header><h1>Flood</h1></header>{PARAGRAPHS_HTML}</div>",
    "headline before the article": f"<main><h1>Flood</h1><article>{PARAGRAPHS_HTML}</article></main>",
    "headline before the content": f"<div>{NAV_LINKS_HTML}</div><h1>Flood</h1><div class=entry-content>{PARAGRAPHS_HTML}</div>",
    "linked headline": f"<div class=post><h1><a href=x>Flood</a></h1>{PARAGRAPHS_HTML}</div>",
    "site name as h1": f"<div><h1>Site</h1><div>{NAV_LINKS_HTML}</div><div><h2>Flood</h2>{PARAGRAPHS_HTML}</div></div>",
    "announced comments": f"<div>{BODY_HTML}</div><div><div><h3>Comments (9)</h3></div>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>",
    "announced comments inside": f"<article>{BODY_HTML}<section><h2>3 Kommentare</h2><p>{BOILERPLATE_TEXT}</section></article>",
    "unnamed sidebar": f"<div id=content><div class=a>{BODY_HTML}</div><div class=b><h3>About</h3><p>{BOILERPLATE_TEXT}</div></div>",
    "paragraphs as divs": f"<div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Yes</div><div>{SECOND_PARAGRAPH}</div></div><div>Site",
    "divs under an h2": f"<div><h2>Flood</h2><div>{FIRST_PARAGRAPH}</div><div>Yes</div><div>{SECOND_PARAGRAPH}</div></div><p>{BOILERPLATE_TEXT}",
    "two headed boxes": f"<div><div><h2>Flood</h2><p>{FIRST_PARAGRAPH}</div><div><h2>Yes</h2><p>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><h2>Yes</h2><p>{SECOND_PARAGRAPH}</section></div>",
    "body in two parts": f"<div class=t><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Yes</div><div class=t><p>{SECOND_PARAGRAPH}</div><p>{BOILERPLATE_TEXT}",
    "table and quotation": f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<table><tr><td>Yes</table><blockquote><p>{SECOND_PARAGRAPH}</div>",
    "wrapper without h1": f"<div class=sidebar-left><div class=content><h2>Flood</h2>{PARAGRAPHS_HTML}</div></div>",
    "wrapper and many comments": f"<div class=sidebar-left>{BODY_HTML}</div><div id=comments>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>",
    "state as a class": f"<article class='post comments-open'>{BODY_HTML}</article>",
    "teaser first": f"<div><article><h2>Next</h2><p>{BOILERPLATE_TEXT}</article></div><article>{BODY_HTML}</article>",
    "only the teaser is an article": f"<div>{BODY_HTML}</div><div><article><h3>Next</h3><p>{BOILERPLATE_TEXT}</article></div>",
    "indented links": f"<article>{BODY_HTML}<div>{' ' * 80}<a href=a>Tweet</a>\n{' ' * 80}<a href=b>Like</a></div>",
    "glued names": f"<div id=maincontent>{BODY_HTML}<div class=adbox>{BOILERPLATE_TEXT}</div><div id=pagefooter>{BOILERPLATE_TEXT}</div>",
    "labels and custom tags": f"<main>{BODY_HTML}<div aria-label=Comments>{BOILERPLATE_TEXT}</div><my-ad>{BOILERPLATE_TEXT}</my-ad></main>",
    "menu left open": f"<nav>{NAV_LINKS_HTML}<article>{BODY_HTML}</article><footer>{BOILERPLATE_TEXT}",
    "header left open": f"<header>{NAV_LINKS_HTML}<main>{BODY_HTML}</main><footer>{BOILERPLATE_TEXT}",
}


@pytest.fixture(scope="module")
def fitted_weights(spark, sample_dir):
    return fit_block_classifier(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, fitted_weights):
    assert fitted_weights != DEFAULT_WEIGHTS
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT
    assert extract_page_text(LAYOUTS[layout], fitted_weights) == ARTICLE_TEXT


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;amp; ch<b>ip</b>s,\n\t&#233;&nbsp;x<br>a &lt;b&gt; 1 < 2 <a href=/>link</a>."
    assert (
        extract_page_text(f"{page}<ul><li>Salt")
        == "Fish &amp; chips, é\u00a0x a <b> 1 < 2 link. Salt"
    )


def test_keeps_low_scoring_block_between_content_blocks():
    strict_weights = (-3.0, 2.0, 0, 0, 0, 0, 0)
    assert extract_page_text("<p>Yes</p>", strict_weights) == ""
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}</p><p>Yes</p><p>{SECOND_PARAGRAPH}</p>",
            strict_weights,
        )
        == f"{FIRST_PARAGRAPH} Yes {SECOND_PARAGRAPH}"
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        terminal_weights = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randrange(6))
            for _ in range(rng.randrange(14))
        ]
        costs = {
            labels: sum(
                capacity for src, dst, capacity in edges if labels[src] != labels[dst]
            )
            - sum(
                weight
                for weight, is_source_side in zip(terminal_weights, labels)
                if is_source_side
            )
            for labels in product([False, True], repeat=7)
        }
        best_labels = min(costs, key=lambda labels: (costs[labels], sum(labels)))
        assert find_source_side(terminal_weights, edges) == [
            node for node in range(7) if best_labels[node]
        ]


def test_drops_long_unlabeled_link_list():
    links = "<li><a href=x>entry</a>" * 50_000
    assert extract_page_text(f"<div>{BODY_HTML}<ul>{links}</ul></div>") == ARTICLE_TEXT


def test_malformed_html_never_raises():
    rng = random.Random(1)
    fragments = re.findall(r"<[^<>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))
    fragments += [
        "<![x",
        "<![CDATA[",
        "<",
        "</",
        "<?",
        "&#",
        "&#x110000;",
        f"&#{'9' * 5000};",
        "\0",
        "<span class=ad>",
    ]
    for _ in range(2_000):
        assert isinstance(extract_page_text("".join(rng.choices(fragments, k=25))), str)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, NAV_LINKS_HTML, ""),
        (None, BODY_HTML, ARTICLE_TEXT),
        (4, FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (5, "<div>" * 20_000 + "<p>😀 deep down.", "😀 deep down."),
        (
            6,
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
            " ".join([FIRST_PARAGRAPH] * 20_000),
        ),
    ]
    pages_df = create_df(
        spark,
        "page_id long, html string, text string",
        [(*case[:2], "old") for case in cases],
    )
    pages_df = with_conflicting_columns(pages_df)
    extracted_df = extract_main_text(pages_df, fit_block_classifier(pages_df)).select(
        "page_id", "text", "n_chars"
    )
    assert_rows(
        extracted_df, [(page_id, text, len(text)) for page_id, _, text in cases]
    )
    assert_rows(
        extract_main_text(pages_df.limit(0), fit_block_classifier(pages_df.limit(0))),
        [],
    )


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(
            split_words(html.unescape(re.sub("<[^>]*>", " ", article_html)))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.extract_article_texts(spark, sample_dir), expected)
