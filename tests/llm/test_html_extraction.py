"""Tests for main-text extraction from HTML. The pages and their malformed markup are synthetic."""

import html
import re

import pytest

from spyhop.llm.html_extraction import extract_text, main_text, query_html_extraction
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import prose, read_sample_rows, with_conflicting_columns

STORY = [prose(seed, 70) for seed in range(4)]
PARAGRAPHS = "".join(f"<p>{paragraph}</p>" for paragraph in STORY)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))


def test_extracts_article_text_from_sample_pages(spark, larger_sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        return "\n".join(filter(None, lines))

    pages = read_sample_rows(larger_sample_dir, "pages")
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert_same_rows(
        collect_sorted_rows(query_html_extraction(spark, larger_sample_dir)), expected
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div>{PARAGRAPHS}</div></div>"
        '<div>See <a href="/a">our terms</a> and <a href="/b">our rules</a></div>',
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{PARAGRAPHS}<tr><td><ul>{LINKS}</table>",
        f'<form><div class="page sidebar-left"><h1>Title</h1>{PARAGRAPHS}</div></form>',
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{PARAGRAPHS}"
        f"<ul>{LINKS}</ul><aside>Also</aside><form>Mail <input></form></article>"
        f'<div id="userComments"><article>{PARAGRAPHS * 3}</article></div>'
        '<div class="cookie-bar">We use cookies</div><p role="contentinfo">Imprint</p>',
        f"<article><h1>Title</h1><div><p>{STORY[0]}</div><div class='ad'>Buy</div>"
        f"<section><p>{'<p>'.join(STORY[1:])}</section></article>",
    ],
    ids=["bare divs", "layout table", "wrappers", "marked furniture", "sections"],
)
def test_removes_boilerplate_across_layouts(page):
    assert main_text(page) == "\n".join(["Title", *STORY])


def test_keeps_second_block_that_meets_density_threshold():
    page = (
        f"<div>{PARAGRAPHS * 2}</div><div><ul>{LINKS}</ul></div><div>{PARAGRAPHS}</div>"
    )
    assert main_text(page) == "\n".join(STORY * 3)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\tb &amp;amp; &#x1F989;&eacute; &lt;i&gt; </p>", "a b &amp; 🦉é <i>"),
        (
            '<p>un<b>bro</b>ken <a href="/">link</a><br>next<p>last',
            "unbroken link\nnext\nlast",
        ),
        ("<title>T</title><script>'</p>'</script><!-- c --><p hidden>h<p>seen", "seen"),
        ("<b><p>one</b> two</p></div></span><p>1 < 2", "one two\n1 < 2"),
        ("plain text", "plain text"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<article class="comments-open"><h1>A</h1></article><p class="comment">Long reply',
            "A",
        ),
        pytest.param(f"<p>a&#{'9' * 5000};b", f"a{chr(0xFFFD)}b", id="huge reference"),
        ("<nav>Home</nav><footer>End</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<![odd]><p>kept</p><a href='", "kept"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_handles_edge_case_rows(spark):
    text_by_html = {None: "", "": "", "<div>" * 20_000 + "deep": "deep"}
    text_by_html[PARAGRAPHS * 1000] = "\n".join(STORY * 1000)
    rows = [(None, None, page) for page in text_by_html] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted_df = extract_text(with_conflicting_columns(pages, "text", "n_chars"))
    expected = [(text, len(text), "extra") for text in text_by_html.values()] * 2
    assert_same_rows(
        collect_sorted_rows(extracted_df, "text", "n_chars", "row"), expected
    )
    assert extract_text(pages.filter("page_id = 1")).collect() == []
