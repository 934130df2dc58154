"""Tests for HTML main-text extraction. All pages are synthetic, some deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardwatch.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from boardwatch.llm.jobs import extract_articles
from boardwatch.llm.tables import read_corpus_table
from tests.llm.support import assert_extra_columns_preserved, documents, generate_text
from tests.support import assert_rows_equal, rows_of

SCHEMA = "page_id BIGINT, html STRING, text STRING"
LINK_LIST_HTML = "<div><ul>" + "<li><a href=x>A link</a></li>" * 5 + "</ul></div>"


def page(seed: int, container: str) -> tuple[str, str]:
    blocks = [
        generate_text(10 * seed + n, num_words)
        for n, num_words in enumerate((6, 50, 2, 40, 3))
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    boilerplate = f"<div><span>Our site</span></div>{LINK_LIST_HTML}"
    markup = f"<body>{boilerplate}<{container}>{body}</{container}>{LINK_LIST_HTML}{boilerplate}</body>"
    return markup, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(
        documents(spark, [(n, *page(n, "article")) for n in range(50)], SCHEMA)
    )


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(sums)


def test_only_word_features_have_positive_weights(weights):
    assert all(
        (score > 0) == feature.is_word for feature, score in weights.scores.items()
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<article><p>a&amp;b &#233;&nbsp;\n c<b>d</b><br>e<p>f", "a&b é cd e\n\nf"),
        (
            "<title>t</title><script>'<p>x</p>'</script><style>p{}</style><!-- y --><p>a b c",
            "a b c",
        ),
        (
            "<article><p>a</p><div class='top-ad'><p>buy</p></div><form>go</form><p>b</p>",
            "a\n\nb",
        ),
        (
            "<header>site</header><article><header><h1>a</h1></header>b<footer>c</footer>",
            "a\n\nb",
        ),
        (
            f"<article>a</article><section id=comments><article>{generate_text(1, 500)}</article>",
            "a",
        ),
        (
            f"<main><article><p>a</p></article><div><p>{generate_text(1, 200)}</p></div></main>",
            "a",
        ),
        (
            "<body class=nav-open><div class=has-sidebar><main><p>a<p hidden>b<p>c</main>",
            "a\n\nc",
        ),
        (
            "<form><div class=content-sidebar><article><p>a</p></article><p>b</p></div></form>",
            "a",
        ),
        (
            "<main><ul><li>a<li class=share>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\n\nc\n\nd\n\ne",
        ),
        ("<article></i>a<![odd]> 1 < 2 &#" + "9" * 5000 + ";</p></div>", "a 1 < 2 �"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ('<article><p>cut off<a href="x', "cut off"),
        ("<article><pre>a <span class=code-comment>R&amp", "a R&"),
    ],
    ids=range(13),
)
def test_extracts_only_article_text(weights, markup, text):
    assert extract_page_text(markup, weights) == text


def test_weights_generalize_to_pages_without_article_tag(weights):
    markup, text = page(100, "div")
    assert extract_page_text(markup, weights) == text
    assert text.split("\n\n")[1] in extract_page_text(markup, TokenWeights())


def test_fits_weights_from_ground_truth_text(spark):
    def make_page_with_blockquote(seed):
        markup, text = page(seed, "div")
        return (
            markup.replace(
                "</body>", f"<blockquote>{generate_text(seed, 300)}</blockquote>"
            ),
            text,
        )

    labelled_pages = documents(
        spark, [(n, *make_page_with_blockquote(n)) for n in range(50)], SCHEMA
    )
    markup, text = make_page_with_blockquote(100)
    assert extract_page_text(markup, fit_token_weights(labelled_pages, "text")) == text
    assert extract_page_text(markup, TokenWeights()) != text


def test_handles_edge_case_rows_and_empty_input(spark, weights):
    long_text = generate_text(1, 60_000)
    rows = [
        (None, None, ""),
        (1, "", ""),
        (1, "", ""),
        (2, f"{'<div>' * 5000}{long_text}", long_text),
    ]
    result = extract_main_text(
        documents(spark, [row[:2] for row in rows], SCHEMA), weights
    )
    assert_rows_equal(result.select("page_id", "html", "text"), rows)
    assert_extra_columns_preserved(result)
    empty_df = documents(spark, [], SCHEMA)
    assert_rows_equal(extract_main_text(empty_df, fit_token_weights(empty_df)), [])


def test_extract_articles_on_sample_data(spark, sample_data):
    def parse_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = rows_of(read_corpus_table(spark, sample_data, "pages"))
    expected = [
        (page_id, url, parse_article(markup), len(parse_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_rows_equal(extract_articles(spark, sample_data), expected)
