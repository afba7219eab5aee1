"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import plans
from rowtide.llm.extraction import extract_main_text, html_to_main_text
from rowtide.sources.datasets import load
from tests.llm.support import preserves_conflicting_columns, with_clashes
from tests.support import row_multiset, make_df, collect_tuples

STORY = [
    "The river rose overnight, and by morning, the lower town was cut off. Nobody was hurt.",
    "Volunteers filled sandbags, moved the archive upstairs, and cooked for two hundred people.",
    "Short.",
    "By Friday, the water had gone down again; the bridge, however, stays closed until May.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
ARTICLE = f"<h1>Flood</h1>{PARAGRAPHS}"
MENU = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>News, sport and weather</a></ul>"
)
COOKIE_NOTICE = "<p>We use cookies, like everyone. Accept them, please.</p>"
COMMENT_TEXT = (
    "I read this twice, and frankly, I disagree. It was worse in my day, believe me."
)
COMMENTS = f"<div><div>reader wrote:</div><p>{COMMENT_TEXT}</p></div>" * 12

LAYOUTS = {
    "tags": f"""<header>{COOKIE_NOTICE}</header><nav>{MENU}</nav><main><article>{ARTICLE}
        <aside>{COOKIE_NOTICE}</aside><footer>{COOKIE_NOTICE}</footer><article><p>{COMMENT_TEXT * 9}</p></article></article>
        <form>{COOKIE_NOTICE}<textarea>Say it.</textarea></form></main><footer>{COOKIE_NOTICE * 20}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topNav">{MENU}</div>
        <div class="cookie-notice">{COOKIE_NOTICE}</div><div class="post tag-social">{ARTICLE}
        <div class="ad">{COOKIE_NOTICE}</div></div><div id="comments"><p>{COMMENT_TEXT * 30}</p></div></div>""",
    "no hints": f"""<div class="a">{MENU}</div><div class="b">{COOKIE_NOTICE}</div>
        <div class="c"><div class="d">{ARTICLE}</div><div class="e">{COMMENTS}</div>
        <div class="f"><h3>About</h3>{COOKIE_NOTICE}</div></div><div class="g">All rights reserved.</div>""",
    "bare divs": f"""<div>{MENU}</div><div>{COOKIE_NOTICE}</div><div>{ARTICLE}</div>
        <div><h3>About</h3>{COOKIE_NOTICE}</div><div>{COMMENTS}</div><div>All rights reserved.</div>""",
    "comments inside": f"<div><div>{ARTICLE}<div><h3>12 opinions</h3>{COMMENTS}</div></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><b>Tip</b> of the day<tr><td>Imprint</table>",
    "headline apart": f"""<div class="x"><h1>Flood</h1></div><div class="y">{PARAGRAPHS}</div>
        <div class="z">{COOKIE_NOTICE}</div>""",
    "inside a form": f"<form><div class='menu'>{MENU}</div><div>{ARTICLE}</div></form>",
    "wrapped paragraphs": "<div><h1>Flood</h1>{}</div><div class='x'>{}</div>".format(
        "".join(f"<div><p>{text}</p></div>" for text in STORY), COOKIE_NOTICE
    ),
    "nothing else": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert html_to_main_text(page).split("\n") == ["Flood", *STORY]


def test_preserves_article_headings_lists_blockquotes_and_tables():
    extra = "<h2>Needs</h2><ul><li>boots<li>soup</ul><blockquote>Wet</blockquote><table><td>1<td>2"
    page = f"<div class='a'>{COOKIE_NOTICE}</div><div class='b'>{PARAGRAPHS}{MENU}{extra}</table></div>"
    assert html_to_main_text(page).split("\n") == [
        *STORY,
        "Needs",
        "boots",
        "soup",
        "Wet",
        "1",
        "2",
    ]


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(
    "part",
    [
        "<section id='discussion'><h2>More</h2>{}</section>",
        "<section id='related-work'><h2>More</h2>{}</section>",
        "<div class='section' id='social-costs'><h2 id='social'>More</h2>{}</div>",
        "<h2 id='side-effects'>More</h2>{}",
    ],
)
def test_preserves_article_sections_with_boilerplate_like_ids(tag, part):
    page = (
        f"<{tag}>{ARTICLE}{PARAGRAPHS * 4}{part.format(f'<p>{STORY[1]}</p>')}</{tag}>"
    )
    assert html_to_main_text(page).split("\n") == [
        "Flood",
        *STORY * 5,
        "More",
        STORY[1],
    ]


def test_ratio_heuristics_remove_labelled_boilerplate_inside_article():
    page = f"""<article>{ARTICLE}<p class="share">Share this</p><div class="ad">{COOKIE_NOTICE}</div>
        <h3 class="related">Read on</h3>{MENU}<section id="comments"><h3>Opinions</h3>{COMMENTS}"""
    assert html_to_main_text(page).split("\n") == ["Flood", *STORY]


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<article><p> a&amp;b\n\t<b>bo</b>ld <a href=x>link</a> &lt;p&gt; &#233;&#x1F33F;<br>on
        <script>var p = "</p>";</script><!-- <p>no</p> --><span hidden>no</span><style>p{}</style>
        <p style="display: none">no<p>two<br> <br>three"""
    assert html_to_main_text(page) == "a&b bold link <p> é🌿 on\ntwo\nthree"


@pytest.mark.parametrize(
    "page", ["", " ", "<p></p>", f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}", MENU]
)
def test_page_without_article_returns_empty_text(page):
    assert html_to_main_text(page) == ""


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> </body> <![x <!-- < &#x110000; <a <script> word."


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()) | st.text(max_size=3)))
def test_arbitrary_input_yields_only_trimmed_non_empty_lines(fragments):
    text = html_to_main_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        html_to_main_text(f"<article>{PARAGRAPHS * 10_000}").split("\n")
        == STORY * 10_000
    )
    assert html_to_main_text("<div>" * 20_000 + ARTICLE).split("\n") == [
        "Flood",
        *STORY,
    ]


def test_preserves_rows_for_null_and_duplicate_pages(spark):
    rows = [(1, None), (None, "<p>Hi.</p>"), (None, "<p>Hi.</p>")]
    pages_df = with_clashes(make_df(spark, rows, "page_id bigint, html string"), "text")
    result_df = extract_main_text(pages_df)
    assert row_multiset(result_df.select("page_id", "text")) == row_multiset(
        [(1, ""), (None, "Hi."), (None, "Hi.")]
    )
    assert (
        preserves_conflicting_columns(result_df)
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )


def test_extracts_exact_article_text_from_dataset_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    dataset_dir = str(data_dir / "sf0.01")
    pages = collect_tuples(load(spark, dataset_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert row_multiset(plans.page_texts(spark, dataset_dir)) == row_multiset(expected)
