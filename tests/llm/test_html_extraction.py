"""Tests for extracting article text from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, read_table_rows
from tillroll.llm import jobs
from tillroll.llm.html_extraction import extract_article

ARTICLE_BLOCKS = [
    "The title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 30),
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{generate_text(i, 3)}</a>" for i in range(12))
    + "</ul>"
)
LONG_REPLIES_HTML = "".join(f"<p>{generate_text(i, 200)}</p>" for i in range(5, 9))


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav>{ARTICLE_HTML}<footer>{generate_text(4, 50)}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>Map {LINK_LIST_HTML}</div>",
        f"<div><p>{generate_text(4, 15)}</p></div><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td><a href=x>Imprint</a></table>",
        f"<main><article>{ARTICLE_HTML}</article><section id='comments'>{LONG_REPLIES_HTML}</section></main>",
        f"<main><article>{ARTICLE_HTML}</article><div><p>{generate_text(5, 70)}<p>{generate_text(6, 70)}</div></main>",
        f"<article>{ARTICLE_HTML}<aside>{generate_text(4, 90)}</aside><form><p>Your name</form></article>",
        f"<form><div class='with-sidebar'><article>{ARTICLE_HTML}</article></div></form>",
        f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{LINK_LIST_HTML}</div></div>",
        f"<form><div id=sidebar-layout><div>{ARTICLE_HTML}</div><div id=menu>{LINK_LIST_HTML}</div></div></form>",
        f"<div class=cookie-notice><p>{generate_text(4, 300)}</p></div><div>{ARTICLE_HTML}<p hidden>no</p></div>",
        "<div>"
        + "".join(f"<div>{block}</div>" for block in ARTICLE_BLOCKS)
        + f"</div><div>{LINK_LIST_HTML}</div>",
        f"<div>{LINK_LIST_HTML}</div><div>{'<br><br>'.join(ARTICLE_BLOCKS)}</div><div>{LINK_LIST_HTML}</div>",
        "<article><header><h1>{}</h1><p>By A. N. Other</header><section><p>{}<p>{}</section>"
        "<section><p>{}</section><ul><li>{}</ul></article>".format(*ARTICLE_BLOCKS),
    ],
    ids=range(15),
)
def test_removes_boilerplate(page):
    assert extract_article(page).split("\n") == ARTICLE_BLOCKS


def test_threshold_selects_both_parts_of_split_article():
    page = f"<div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div><div><p>{generate_text(9, 70)}<p>{generate_text(8, 50)}</div>"
    assert extract_article(page).split("\n") == [
        *ARTICLE_BLOCKS,
        generate_text(9, 70),
        generate_text(8, 50),
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (
            "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>x -->",
            "",
        ),
        ("<p> a\t&amp;\n b&nbsp;&#x41;&#66;&eacute; &lt;p&gt; </p>", "a & b ABé <p>"),
        ("<p>un<b>bro</b>ken <a href='a>b'>link</a> 1 < 2", "unbroken link 1 < 2"),
        ("\ufeff<P><B>one<P>two</I></SPAN></p>three", "one\ntwo\nthree"),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/pa=' x", "div", "article", "h1", "li", "script", "<!--"])
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(parts):
    text = extract_article("".join(parts))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_page_texts_match_article_element_on_sample_data(spark, medium_tables):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    expected = [
        (page_id, get_expected_text(page))
        for page_id, _, page in read_table_rows(medium_tables, "pages")
    ]
    assert_same_rows(
        jobs.page_texts(spark, medium_tables).select("page_id", "text"), expected
    )
