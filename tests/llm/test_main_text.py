import html
import re

import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.main_text import extract_main_text, extract_page_text
from gaugeworks.workspace import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.samples import random_prose, read_table_rows, with_conflicting_columns

ONE = random_prose(40, 1)
TWO = random_prose(30, 2)
OTHER = random_prose(60, 3)
LINKS = "".join(f'<li><a href="/{n}">{random_prose(4, n)}</a>' for n in range(9))
ARTICLE = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}"
LAYOUTS = {
    "no hints at all": f"""<div><ul>{LINKS}</ul></div><div>We use cookies.</div>
        <div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div></div>
        <div><div><b>Someone</b><p>{random_prose(15, 4)}</p></div></div><div>(c) Example</div>""",
    "blocks are divs": f"""<div><div>Title</div><div>{ONE}</div><div>Short.</div>
        <div>{TWO}</div></div><div><div>Imprint</div></div>""",
    "a table with breaks": f"""<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>
        {ONE}<br><br>Short.<br/> <br/>{TWO}</td></tr><tr><td>Imprint</table>""",
    "links end the text": f"<h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}<ul>{LINKS}</ul><p>Imprint",
    "named parts": f"""<body class="sidebar"><div id=header>Site</div><div class="has-sidebar">
        <h1 id="comments">Title</h1><p>{ONE}</p><p class='ad-slot'>Buy!<p>Short.</p><p>{TWO}</p>
        <p hidden>{OTHER}</p></div><div id="readerComments"><p>{OTHER}</p></div>""",
    "wrapped blocks around an advert": f"""<div><div><h1>Title</h1></div><div><p>{ONE}</p></div>
        <div class="promo2"><p>Buy</p><p>now</p></div><div><p>Short.</p></div>
        <div id="f3ad9c"><p>{TWO}</p></div></div><div><p>Imprint</p></div>""",
    "a named body": f"""<h1>Title</h1><div class="entryContent"><div><p>{ONE}</p><p>Short.</p></div>
        <p><a href=#>Share</a> | <a href=#>Print</a></p><p>{TWO}</p></div><div>{TWO}</div>""",
    "only a teaser is an article": f"""<div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</div>
        <article><h3>Next</h3><p>{random_prose(5, 5)}</p></article>""",
    "semantic elements": f"""<title>T</title><form><header><h1>Site</h1></header><div>{OTHER}</div>
        <article><header><h1>Title</h1></header><section><p>{ONE}</p></section>
        <aside>{OTHER}</aside><SCRIPT>if (a < b) "</p><p>x"</SCRIPT><!-- <p>x</p> -->
        <div><p>Short.</p></div><form><p>Sign up</p></form><p title="a > b">{TWO}</p>
        <article>{OTHER}</article></article><footer>{OTHER}</footer></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_decodes_character_references_and_normalizes_whitespace():
    page = "<p> a\n &amp;lt; <b>b</b>old&nbsp;&#233;&#x41;<br>1 < 2 &#000000066; </p>"
    assert extract_page_text(page) == "a &lt; bold éA 1 < 2 B"
    assert extract_page_text(f"x&#{'9' * 5000};") == "x�"


def test_keeps_all_identical_regions():
    assert extract_page_text(f"<div><p>{ONE}</p></div>" * 2) == f"{ONE}\n\n{ONE}"


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</i>", "<!--", '<a b="', "<script ", "<p class=a-"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert extract_page_text(f"<p>{ONE}</p>{piece * 100_000}") == ONE


def test_corpus_main_text_matches_article_element(spark, medium_data):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = [
        (p["page_id"], p["url"], extract_article_text(p["html"]))
        for p in read_table_rows(medium_data, "pages")
    ]
    assert_same_rows(
        queries.page_main_texts(spark, medium_data), [(*p, len(p[2])) for p in pages]
    )


def test_edge_case_rows(spark):
    paragraphs = [random_prose(20, n) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases.append(("<p>".join(paragraphs), "\n\n".join(paragraphs)))
    pages = create_local_df(
        spark, [(page, "old") for page, _ in cases], "html string, text string"
    )
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages)).select("html", "text"), cases
    )
    assert extract_main_text(pages.limit(0)).collect() == []
