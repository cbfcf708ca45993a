"""Test block extraction on malformed HTML and main text extraction on unseen layouts."""

import html
import re

import pytest

from signupsieve.llm import queries
from signupsieve.llm.html_blocks import extract_text_blocks
from signupsieve.llm.main_text import Split, extract_main_text, fit_block_tree
from signupsieve.llm.page_layouts import generate_labelled_pages
from tests.llm.corpora import read_source_table
from tests.support import make_df

# One synthetic article, embedded in several page layouts.
TITLE = "Tides & ferries"
PARAGRAPHS = [
    "The ferry to the northern island leaves twice a day, and its times follow the tide, which"
    " comes in about fifty minutes later every day, so that no two weeks have one timetable.",
    "Nobody minds.",
    "In winter the crossing is often cancelled, and the islanders keep enough flour, fuel and"
    " patience in store to last for a fortnight without any visit from the mainland.",
]
BODY = f"<h1>{html.escape(TITLE)}</h1>" + "".join(
    f"<p>{text}</p>" for text in PARAGRAPHS
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
USER_COMMENT = (
    "I took this ferry last year and it was late both ways, which spoiled our holiday."
)
LAYOUTS = {
    "tags": f"""<header><h1>Island News</h1><nav>{MENU}</nav></header><main><article>{BODY}
        <aside>{USER_COMMENT}</aside></article><section id=comments><article><p>{USER_COMMENT}</article>
        </section></main><form><p>Get our letter every week<input></form><footer>© Us</footer>""",
    "names": f"""<body class=sidebar-left><div id=cookieBanner>{USER_COMMENT}</div>
        <div class="page has-sidebar"><div class=content>{BODY}<div class=share>{MENU}</div></div>
        <div class=sidebar><p>{USER_COMMENT}</div></div><div class=comment><p>{USER_COMMENT * 9}</div>""",
    "bare": f"""<div>{MENU}</div><div>We use cookies on this site. <a href=/ok>Agree</a></div>
        <div>{BODY}</div><div><div><a href=/u>sam</a> wrote</div><p>{USER_COMMENT}</div>
        <div>© Us</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>© Us, all rights reserved</table>",
    "form": f"<form><div>{MENU}</div><div class=story>{BODY}</div><div>{USER_COMMENT}</div></form>",
    "alone": BODY,
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


# Synthetic, deliberately malformed HTML.
@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a\n <B>b</B>c<p>d &lt;p&gt; &#233;&amp;amp;&nbsp;e",
            ["a bc", "d <p> é&amp; e"],
        ),
        ("a<br>b<br> <BR/>c<hr>d", ["a b", "c", "d"]),
        ("<title>t</title><script>'</p>'</SCRIPT >a<!-- <p> -->b<style>p{}", ["ab"]),
        ("<a title='x > y' href=a/>1 < 2</a> > 0</div></p><", ["1 < 2 > 0", "<"]),
        ("<p hidden>a<p>b<span style='DISPLAY: none'>c</span><svg><g>d</svg>e", ["be"]),
        ("<p>a<select><option>b<option>c</select> d", ["a d"]),
        ("a &#" + "9" * 5000 + ";", ["a �"]),
        ("<div>" * 100_000 + "deep" + "</b>" * 100_000, ["deep"]),
        ("a" + "<a b='" * 100_000, ["a"]),
    ],
    ids=range(9),
)
def test_extracts_text_blocks_from_malformed_html(page, blocks):
    assert [block[0] for block in extract_text_blocks(page)] == blocks


def test_computes_word_count_and_link_density():
    blocks = extract_text_blocks("<li>ab <a href=x>cd ef<li>gh")
    assert [block[:3] for block in blocks] == [("ab cd ef", 3, 4 / 6), ("gh", 1, 0)]


def test_extracts_article_from_every_layout(spark, tree):
    pages = make_df(spark, layout=list(LAYOUTS), html=list(LAYOUTS.values()))
    texts = dict(extract_main_text(pages, tree).select("layout", "text").collect())
    assert texts == dict.fromkeys(LAYOUTS, "\n\n".join([TITLE, *PARAGRAPHS]))


@pytest.mark.xfail(
    reason="a paragraph between a very short one and a menu passes for a sidebar"
)
def test_extracts_full_article_from_flat_page(spark, tree):
    pages = make_df(spark, html=[f"{MENU}{BODY}{MENU}<div>© Us</div>"])
    assert extract_main_text(pages, tree).first().text == "\n\n".join(
        [TITLE, *PARAGRAPHS]
    )


@pytest.mark.parametrize("is_flat, min_f1", [(False, 0.97), (True, 0.8)])
def test_block_classifier_exceeds_min_f1_on_held_out_pages(
    spark, tree, is_flat, min_f1
):
    seeds = [seed for seed in range(1000, 1400) if (seed % 4 == 3) == is_flat]
    pages = generate_labelled_pages(spark, seeds).withColumnRenamed("text", "wanted")
    pairs = [
        (set(row.text.split("\n\n")), set(row.wanted.split("\n\n")))
        for row in extract_main_text(pages, tree).collect()
    ]
    assert (
        sum(2 * len(a & b) for a, b in pairs) / sum(len(a) + len(b) for a, b in pairs)
        > min_f1
    )


def test_tree_can_split_on_adjacent_block_features_alone(spark):
    page = "<p>one<p>two<p><a href=x>link</a><p>wanted<p>three<p>four"
    tree = fit_block_tree(
        make_df(spark, html=[page] * 30 + [None], text=["wanted"] * 30 + [None])
    )
    assert tree == Split("previous_link_density", 0.5, False, True)


def test_empty_and_long_pages(spark, tree):
    long_page = "<article>" + "<p>😀 a few more words</p>" * 50_000
    pages = make_df(spark, html=[None, "", f"<nav>{MENU}</nav>", long_page])
    *empty_rows, long_row = (
        extract_main_text(pages, tree).select("text", "n_chars").collect()
    )
    assert (
        empty_rows == [("", 0)] * 3
        and long_row.n_chars == len(long_row.text) == 20 * 50_000 - 2
    )


def test_page_texts_returns_each_article(spark, sample_data):
    expected = []
    for page in read_source_table(sample_data, "pages").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_data).collect()) == sorted(expected)
