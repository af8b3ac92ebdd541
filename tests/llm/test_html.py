"""Tests for main-text extraction, using synthetic pages with known article text."""

import html
import random
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.html_content import (
    ContentModel,
    find_max_subarray,
    extract_text,
    fit_content_model,
)
from tablewright.llm.html_tokens import BOX_TAG, LINK_WORD, UNMARKED, WORD
from tests.support import assert_same_rows

FRAGMENTS = "<p> </p> <li> <tr> <td> <a </a> <h1> <article> < > = ' x".split()


def generate_page(rng: random.Random, style: str) -> tuple[str, str]:
    """Return a page and its main text, using semantic ``tags``, semantic ``classes`` or neither."""

    def make_words(min_words, max_words):
        return " ".join(
            f"w{rng.randrange(9999)}" for _ in range(rng.randint(min_words, max_words))
        )

    def wrap(tag, css_class, content):
        tag = tag if style == "tags" else "div"
        css_class = f"c{rng.randrange(999)}" if style == "unnamed" else css_class
        return f'<{tag} class="{css_class}">{content}</{tag}>\n'

    def make_links():
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{make_words(1, 4)}</a>' for _ in range(6))
            + "</ul>"
        )

    title = make_words(3, 8)
    paragraphs = [make_words(25, 90) for _ in range(4)]
    list_item = make_words(1, 4)
    linked_paragraphs = [
        re.sub(r"(w\d*7) ", r'<a href="/">\1</a> ', text) for text in paragraphs
    ]
    body = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in linked_paragraphs)
    body += f"<ul><li>{list_item}</li></ul>"
    comment = wrap("div", "author", make_words(1, 2)) + wrap(
        "div", "body", f"<p>{make_words(5, 25)}</p>"
    )
    sections = [
        wrap("div", "cookie-notice", make_words(8, 15)),
        wrap("header", "masthead", wrap("nav", "menu", make_links())),
        wrap("div", "ad", make_words(5, 12)),
        wrap(
            "div",
            "columns",
            wrap("article", "story", body) + wrap("aside", "sidebar", make_links()),
        ),
        wrap("section", "comments", wrap("article", "comment", comment) * 2),
        wrap("footer", "footer", make_words(5, 15)),
    ]
    return f"<html><body>{''.join(sections)}", " ".join([title, *paragraphs, list_item])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("taught, label", [("tags", None), ("unnamed", "truth")])
def test_model_generalizes_to_held_out_pages_of_every_style(table, taught, label):
    rng = random.Random(6)
    train_df = table(
        "html string, truth string", [generate_page(rng, taught) for _ in range(60)]
    )
    model = fit_content_model(train_df, label, max_pages=50)
    weights = [
        model.weight(UNMARKED, feature) for feature in (BOX_TAG, "p", LINK_WORD, WORD)
    ]
    assert weights[0] < weights[1] < 0 < weights[2] < weights[3]
    for style in ("tags", "classes", "unnamed"):
        pages = [generate_page(rng, style) for _ in range(100)]
        assert sum(model.main_text(page) == expected for page, expected in pages) >= 95


@pytest.mark.parametrize(
    "page, expected",
    [
        ("just  text &amp; more", "just text & more"),
        (
            "<p>un<b>bro</b>ken<br>line &lt;b&gt; &#x1F600;&nbsp;1 < 2",
            "unbroken line <b> 😀 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><p title="a>b">y<!-- <p>z --></p>',
            "y",
        ),
        (
            "<article><p>a<div class='adSlot'>buy</div><p>b<form>c</form></article>d",
            "a b",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button> <i style='display: none'>d</i>e",
            "a e",
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1></header>b</article>",
            "a b",
        ),
        ('<form><div class="has-sidebar"><main><p>a</p></main><p>b</div></form>', "a"),
        ("<P>a</I></P><svg/><P>b<script>never closed", "a b"),
        ("<nav>only a menu</nav>", ""),
        (
            '<div class="text with-sidebar"><h2>a</h2><table><tr><td>b<td>c</table></div>',
            "a b c",
        ),
        (
            "<table><tr><td>left side<td><p>a b c<p>d<tr><td>small print</table>",
            "a b c d",
        ),
        ('<div>x</div><div><div class="t">a</div><div class="t">b</div></div>', "a b"),
        (
            f"<div><h1>a</h1><p>{'b ' * 90}</div><div><p>{'reply ' * 300}</div>",
            "a" + " b" * 90,
        ),
    ],
)
def test_extracts_main_text_from_markup(page, expected):
    assert ContentModel().main_text(page) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_normalized_text(fragments):
    text = ContentModel().main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_deeply_nested_pages(table):
    nested_html = "<div><b>" * 20_000 + "word " * 200_000
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, nested_html, "x")]
    pages_df = table("page_id long, html string, text string", rows)
    empty_rows = [(page_id, "", 0) for page_id in (1, 1, None)]
    assert_same_rows(
        extract_text(pages_df, fit_content_model(pages_df)),
        [*empty_rows, (2, " ".join(["word"] * 200_000), 999_999)],
    )


def test_extracts_articles_from_sample_pages(spark, data):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{data}/pages.parquet").itertuples(
        index=False
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, data), expected)
