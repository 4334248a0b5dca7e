"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

import random
import re
from html import unescape

import pytest

from footfall.llm import queries
from footfall.llm.main_text import extract_content_blocks, extract_main_text
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import generate_prose, read_table_rows

PARAGRAPHS = [generate_prose(seed, 40).replace("\n", " ") for seed in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(30))
ASIDE = generate_prose(9, 30)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>Title</h1></header><div>{BODY}</div><footer>Tags</footer>
        </article><section id="comments"><article><p>{ASIDE * 20}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><form><p>{ASIDE}</p></form><footer>{ASIDE}</footer>""",
    "meaningless classes": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b">{ASIDE}</div>
        <div class="c"><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div>
        <div class="d"><h3>More</h3><p>{ASIDE}</p></div><div class="e">© Someone, 2024.</div>""",
    "no classes": f"""<div><ul>{LINKS}</ul></div><div>{ASIDE}</div>
        <div><h1>Title</h1>{BODY}</div><div><p>© Someone, 2024.</p></div>""",
    "table": f"""<table><tr><td class="l"><ul>{LINKS}</ul><td class="m"><h1>Title</h1>{BODY}
        <td class="r">{ASIDE}</table>""",
    "line breaks": f"""<div class="x">Hello.</div><h1>Title</h1>
        <div class="y">{"<br>".join(PARAGRAPHS)}</div><div class="z">{ASIDE}</div>""",
    "divisions for paragraphs": f"""<div class="x">{ASIDE}</div>
        <div class="y"><h1>Title</h1>{BODY.replace("p>", "div>")}</div>""",
    "wrapped paragraphs": f"""<div class="x">{ASIDE}</div><div class="y"><h1>Title</h1>
        {BODY.replace("<p>", '<div class="w"><p>').replace("</p>", "</p></div>")}</div>""",
    "wrappers": f"""<form><div class="with-sidebar"><article class="comments-open"><h1>Title</h1>
        <div class="cookieNotice">{ASIDE}</div>{BODY}<p hidden>{ASIDE}</p>
        <p style="display: none">x</p><span class="ad">Buy!</span></article></div></form>""",
    "comments as articles": f"""<article><h1>Title</h1>{BODY}</article>
        <section><article><p>{ASIDE * 900}</p></article></section>""",
    "comments inside the article": f"""<article><h1>Title</h1>{BODY}
        <article><p>{ASIDE * 900}</p></article></article>""",
    "unnamed comments": f"""<div class="a"><h1>Title</h1>{BODY}</div>
        <div class="b">{f'<div class="c"><p>{ASIDE}</p></div>' * 30}</div>""",
    "replies": f"""<div class="a"><h1>Title</h1>{BODY}<ol class="commentlist"><li>{ASIDE}</ol></div>
        <div class="reply">{ASIDE * 900}</div>""",
    "wrapper named after its sidebar": f"""<div class="sidebar-right">
        <div><h1>Title</h1>{BODY}</div><div class="sidebar">{ASIDE}</div></div>""",
    "topics and states as classes": f"""<div class="has-sidebar"><div class="post tag-social">
        <div class="entry-header"><h1>Title</h1></div><div class="entry-content">{BODY}</div></div>
        <div class="sidebar">{ASIDE * 20}</div></div>""",
    "site name as a headline": f"<div><h1>Site</h1></div><article><h1>Title</h1>{BODY}</article>",
    "lead apart from the body": f"""<div class="a"><h1>Title</h1>
        <div class="b">{BODY.replace("</p>", '</p></div><div class="c">', 1)}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_and_drops_boilerplate(layout):
    head = '<head><title>Site</title><style>p {}</style><script>x = "<p>no</p>"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_content_blocks(page, 0.5) == ["Title", *PARAGRAPHS]


def test_smoothing_keeps_short_article_blocks():
    short_blocks = "<h2 id=related>Part</h2><ul><li>one<li>two</ul>"
    short_blocks += "<table><tr><th>a<td>1</table><pre> b\n c"
    page = f'<div class="a">Hello.</div><div class="b">{BODY}{short_blocks}</div>'
    assert extract_content_blocks(page, 0.5) == [
        *PARAGRAPHS,
        "Part",
        "one",
        "two",
        "a",
        "1",
        "b c",
    ]
    assert extract_content_blocks(page, 0.0)[0] == "Hello."


def test_keeps_short_trailing_section():
    sections = f"<section>{BODY}</section><section><h2>End</h2><p>Short.</p></section>"
    page = f'<main><h1>Title</h1>{sections}<section class="x">{ASIDE}</section></main>'
    assert extract_content_blocks(page, 0.5) == ["Title", *PARAGRAPHS, "End", "Short."]


@pytest.mark.parametrize(
    "layout",
    [
        '<article><h1>Title</h1><div class="body">{}</div></article>',
        '<div class="a"><h1>Title</h1><div class="body"><div>{}</div></div></div>',
        '<main><h1>Title</h1><div class="body">{}</div></main>',
    ],
)
@pytest.mark.parametrize(
    "parts",
    [
        "<section>{}</section><section>{}</section>",
        '<div class="x">{}</div><div class="y">{}</div>',
    ],
)
def test_keeps_nested_sections_of_unequal_length(layout, parts):
    body = parts.format(BODY, "<p>Short.</p>") + f"<aside><p>{ASIDE}</p></aside>"
    page = f'<div><h1>Site</h1>{layout.format(body)}<div class="z"><p>{ASIDE}</p></div></div>'
    assert extract_content_blocks(page, 0.5) == ["Title", *PARAGRAPHS, "Short."]


def test_keeps_all_sections_when_headline_is_wrapped():
    page = f"""<div class="post"><div class="entry-header"><h1>Title</h1></div>
        <div class="body"><section>{BODY}</section><section><p>Short.</p></section></div></div>"""
    assert extract_content_blocks(page, 0.5) == ["Title", *PARAGRAPHS, "Short."]


def test_drops_site_name_and_tagline():
    page = f"<div><h1>Site</h1><p>A motto.</p></div><div><h2>Title</h2>{BODY}</div>"
    assert extract_content_blocks(page, 0.5) == ["Title", *PARAGRAPHS]


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><P>a&amp;b &lt;p&gt;&#233;&#x1F600;<!-- <p>no -->\n\t c<b>d<a>e</a><p><i>f &am"
    assert extract_content_blocks(page, 0.5) == ["a&b <p>é😀 cde", "f &am"]


def test_handles_fuzzed_markup():
    tokens = "< > </ <! <![ <!-- --> <? & &# &#x ; = \" ' / p div a br script form li td h1 x . \x00"
    rng = random.Random(0)
    for _ in range(3000):
        page = "".join(
            rng.choices([*tokens.split(), " ", "<p>", "<article>", "9" * 5000], k=20)
        )
        assert all(
            block == " ".join(block.split()) != ""
            for block in extract_content_blocks(page, 0.5)
        )


def test_handles_edge_case_pages(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{ASIDE}</nav><article></article>": "",
        "bare text": "bare text",
        "<div>" * 20_000 + "deep": "deep",
        **{
            "a" + fragment * 100_000: "a"
            for fragment in ("<a ", "<!--", '<a b="', "</x", "<style ")
        },
        """<p title='a>b' CLASS=x>1 < 2<script src="s"/><svg/> <br/>3""": "1 < 2\n3",
        BODY * 3000: "\n".join(PARAGRAPHS * 3000),
    }
    pages_df = make_df(
        spark,
        [(html, "clash") for html in text_by_html] * 2,
        "html string, text string",
    )
    assert_rows_equal(
        extract_main_text(pages_df).drop("n_blocks"), [*text_by_html.items()] * 2
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_page_main_text_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, html in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", "")
        blocks = [
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_text(spark, sample_dir), expected)
