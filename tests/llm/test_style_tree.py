"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import re
from html import unescape

import pytest

from orderwake.llm.page_tree import PageTree
from orderwake.llm.queries import page_texts
from orderwake.llm.style_tree import extract_main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_words, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")
SLOGAN = "Kites and string for every kind of weather, since the day we opened our doors"


def make_article_text(seed: int, num_words: int = 30) -> str:
    return " ".join(generate_words(seed, num_words)).translate(DIGITS_TO_LETTERS)


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup to identify the article."""
    return f"""<div><div>{SLOGAN}</div>
        <div><div><h1>{make_article_text(page_id, 4)}</h1><p>{make_article_text(page_id)}<p>Thanks for reading.</div>
             <div><div>{make_article_text(-1, 90)}</div><div>Hello {make_article_text(page_id + 500, 1)}</div></div></div>
        <div>Page {page_id}, made on 2024-01-{page_id:02}</div></div>"""


@pytest.mark.parametrize("max_sent_nodes", [1000, 0])
def test_removes_site_boilerplate_but_keeps_same_text_on_other_sites(
    spark, max_sent_nodes
):
    rows = [
        (n, f"http{'s' * (n % 2)}://Kites.example:80/{n}", make_non_semantic_page(n))
        for n in range(2, 14)
    ]
    rows += [
        (
            n,
            "https://other.example/",
            f"<div><div>{make_article_text(n) if n else SLOGAN}</div></div>",
        )
        for n in (0, 20, 21)
    ]
    result = extract_main_text(
        documents(spark, [*rows, rows[0]], PAGE_SCHEMA), max_sent_nodes=max_sent_nodes
    )
    expected = [
        (n, f"{make_article_text(n, 4)}\n{make_article_text(n)}\nThanks for reading.")
        for n in (2, *range(2, 14))
    ]
    assert_same_rows(
        result.select("page_id", "text"),
        [
            *expected,
            (0, SLOGAN),
            (20, make_article_text(20)),
            (21, make_article_text(21)),
        ],
    )


def test_duplicate_and_near_duplicate_articles_are_not_boilerplate(spark):
    rows = [
        (
            n,
            "http://a.example/",
            f"<nav>{make_article_text(n)}</nav><div>{make_article_text(99)}</div>",
        )
        for n in range(9)
    ]
    rows += [
        (
            n,
            "http://b.example/",
            f"<article><p>{make_article_text(99, 200)}<p>{make_article_text(n, 2)}</article>",
        )
        for n in range(10, 19)
    ]
    rows += [
        (
            n,
            "http://c.example/",
            f"<div><p>{make_article_text(99, 200)}<p>{make_article_text(n, 2)}</div>",
        )
        for n in range(19, 29)
    ]
    expected = [(n, make_article_text(99)) for n in range(9)] + [
        (n, f"{make_article_text(99, 200)}\n{make_article_text(n, 2)}")
        for n in range(10, 29)
    ]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_removes_boilerplate_by_markup_and_preserves_edge_case_rows(spark):
    page = """<!DOCTYPE html><HEAD><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></HEAD>
        <header>Site</header><div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
        <div class="page has-sidebar"><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>
        <article><header><h1>Caf&eacute;   &amp;amp; t<b>e</b>a</h1></header><!-- <p>no</p> -->
          <p title="a > b">1 < 2,<br>see <a href="/x">this</a>&#33;<div class="ad">Buy</div>
          <ul><li>first<li>second</ul><p hidden>no</p><p class="closing"><a href="/y">Source</a></p>
          <form><p>Sign up</p></form><section id="comments"><p>Nice post</p></section></article>
        <aside>More</aside></div><footer>&copy; us"""
    article = "Café &amp; tea\n1 < 2, see this!\nfirst\nsecond\nSource"
    cases = [
        (1, "http://a.example", page, article),
        (None, None, page, article),
        (2, "", None, ""),
        (3, "?", "", ""),
    ]
    cases += [
        (4, "http://b.example", "<div>" * 20_000 + "deep", "deep"),
        (5, "b.example", "<nav>a menu</nav>", ""),
    ]
    cases += [
        (6, "http://c.example", "<p>line" * 50_000, "\n".join(["line"] * 50_000)),
        (7, None, "plain <b", "plain"),
    ]
    result = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in cases])
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<script ", '<a b="', "</p>", "&#1", "1"]
)
def test_parses_very_long_malformed_html(piece):
    assert PageTree(f"<p>kept</p>&#{piece * 200_000}").blocks[0] == (0, "kept")


def test_page_texts_query_returns_article_for_each_page(spark, shop_data):
    def extract_article(html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p)>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = [
        (page_id, url, extract_article(html))
        for page_id, url, html in read_table_rows(
            shop_data, "pages", "page_id", "url", "html"
        )
    ]
    assert_same_rows(
        page_texts(spark, shop_data), [(*page, len(page[2])) for page in pages]
    )
