"""Tests for main text extraction. All pages, including reader comments and notices, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstream.llm import plans
from shopstream.llm.main_text import extract_main_text, extract_article
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    read_table_rows,
    with_conflicting_columns,
)

PARAGRAPHS = [
    f"Paragraph {n} tells, at some length, what happened; and so it goes on, for a while."
    for n in range(5)
]
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_TEXT = "\n\n".join(["Title", *PARAGRAPHS])
LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Another page that one could go to</a>" * 30 + "</ul>"
)
COMMENT_HTML = (
    "<p>I read this, and I must say that I disagree, strongly, with all of it.</p>"
)
POST_HTML = f"<div><div><a href=/u>reader</a> 2021-01-04</div>{COMMENT_HTML}</div>"
LEAD = f"<p>{PARAGRAPHS[0]}</p>"
REST = PARAGRAPHS_HTML.partition("</p>")[2]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Title</h1></header>{PARAGRAPHS_HTML}"
    f"<aside>{COMMENT_HTML}</aside><footer>Tags.</footer></article><section>{COMMENT_HTML * 9}</section></main><footer>{COMMENT_HTML}",
    "named": f"<div id=header><h1>Site</h1></div><div class='cookieBar'>{COMMENT_HTML}</div><div class=post><h1>Title</h1>"
    f"<div class='ad-slot'>Buy now.</div>{PARAGRAPHS_HTML}</div><div id=comments><h2>Replies</h2>{COMMENT_HTML * 20}</div>",
    "unnamed": f"<div><div class=a>{LINKS_HTML}</div><div class=b><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=c>{COMMENT_HTML}</div>"
    f"<div class=d><h3>Voices</h3>{f'<div>{COMMENT_HTML}</div>' * 30}</div><div class=e>All rights reserved.</div></div>",
    "bare": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div>{COMMENT_HTML}</div><div><p>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{PARAGRAPHS_HTML}<td>Buy now, it is cheap.<tr><td>Imprint.</table>",
    "breaks": f"<div>{LINKS_HTML}</div><div><h2>Title</h2>{'<br> <br/>'.join(PARAGRAPHS)}</div><div class=x>Buy now.</div>",
    "divs": f"<div class=a><h1>Title</h1></div><div class=b><div>{'</div><div>'.join(PARAGRAPHS)}</div></div>{COMMENT_HTML}",
    "wrapped": f"<div class=a><h1>Title</h1>{''.join(f'<div class=b><p>{text}</div>' for text in PARAGRAPHS)}</div>"
    "<div class=c><p>Buy now, it is cheap.</div>",
    "form": f"<form><div class='page sidebar-left'><h1>Title</h1>{PARAGRAPHS_HTML}<form>Your name, please.</form></div></form>",
    "numbered": f"<div class=c1>{COMMENT_HTML}</div><div class=c2><h1>Title</h1>{PARAGRAPHS_HTML}</div>"
    f"<div class=c3>{COMMENT_HTML * 2}</div>",
    "boxes": f"<div class=box><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=box><h3>About</h3>{COMMENT_HTML}</div>",
    "lead": f"<div><h1>Title</h1><div class=a><p>{PARAGRAPHS[0]}</div><div class=b>Buy now.</div>"
    f"<div class=c>{PARAGRAPHS_HTML.partition('</p>')[2]}</div><div class=d>{COMMENT_HTML}</div></div>",
    "teasers": f"<div class=a><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=b>{f'<article>{COMMENT_HTML}</article>' * 9}</div>",
    "replies": f"<article><h1>Title</h1>{PARAGRAPHS_HTML}<section>{f'<article>{COMMENT_HTML}</article>' * 9}</section></article>",
    "long talk": f"<div class=a><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=b><h3>Voices</h3>{COMMENT_HTML * 12}</div>",
    "long notice": f"<div class=a>{COMMENT_HTML * 8}</div><div class=b><h1>Title</h1>{PARAGRAPHS_HTML}</div>",
    "thread inside": f"<article><h1>Title</h1>{PARAGRAPHS_HTML}<section><h3>Voices</h3><div>{POST_HTML * 9}</div></section></article>",
    "advert inside": f"<article><h1>Title</h1>{LEAD}<div class=x>It is cheap, so <a href=/b>buy</a>.</div>{REST}",
    "links inside": f"<div class=a><h1>Title</h1>{LEAD}<div class=b><h3>Read on</h3>{LINKS_HTML}</div>{REST}</div>",
    "sections": f"<div><h1>Title</h1><div class=a>{LEAD}</div><div class=a>{REST}</div></div><div>{COMMENT_HTML * 2}</div>",
    "opening": f"<div><div class=a><h1>Title</h1>{LEAD}</div><div class=b>{REST}</div></div><div>{COMMENT_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_article(
            f"<html><head><title>Site</title><body class='nav'>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_title_tag_distinguishes_headline_from_site_name():
    page = f"<title>Title | Site</title><div class=a><h1>Site</h1><p>All that is new.</div>{LINKS_HTML}"
    page += f"<div class=b><h2>Title</h2>{PARAGRAPHS_HTML}</div><div class=c><h2>Voices</h2>{COMMENT_HTML * 12}</div>"
    assert extract_article(page) == ARTICLE_TEXT


def extract_marked_article(page: str) -> str:
    parts = re.split(
        r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        " ".join(html.unescape(part).split()) for part in parts if part.strip()
    )


def test_extracts_exact_articles_from_sample_pages(spark, sample_corpus):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in plans.page_texts(spark, sample_corpus).collect()
    }
    for page in read_table_rows(sample_corpus, "pages"):
        assert actual[page["page_id"]] == (
            text := extract_marked_article(page["html"]),
            len(text),
        )


def test_ratio_heuristics_find_articles_without_semantic_markup(sample_corpus):
    pages = [page["html"] for page in read_table_rows(sample_corpus, "pages")]
    stripped_pages = (
        re.sub(r"(</?)(article|nav|footer|div)[^>]*", r"\1div", page).replace(
            "h1>", "p>"
        )
        for page in pages
    )
    exact_matches = sum(
        extract_article(stripped) == extract_marked_article(page)
        for stripped, page in zip(stripped_pages, pages, strict=True)
    )
    assert exact_matches > 0.95 * len(pages)


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_short_blocks_adjacent_to_paragraphs(container):
    short_blocks = "<h2>Part</h2><ul><li>a<li>b</ul><blockquote><p>q</blockquote>"
    short_blocks += "<table><tr><td>1<td>2</table><pre>x =\n 1</pre>"
    page = f"<{container}><h1>Title</h1>{PARAGRAPHS_HTML}{short_blocks}<p><a href=/s>Source</a></p>{LINKS_HTML}</{container}>"
    assert extract_article(page) == "\n\n".join(
        [ARTICLE_TEXT, "Part", "a", "b", "q", "1", "2", "x = 1", "Source"]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> A&amp;B&nbsp;&#233;&lt;b&gt; &amp;lt;\n<b>x</b><i>y<br>z",
            "A&B é<b> &lt; xy z",
        ),
        (
            "<p>a<script>'</p><p>no'</script><!-- no --><span hidden>no</span><style>no</style>b</P></div>",
            "ab",
        ),
        (
            "<p>a<div style='display: none'><p>no</div><p>b<button><div>no</div></button>c<![if x]>",
            "a\n\nbc",
        ),
        ("<nav>Home</nav><article></article><footer>All rights reserved.</footer>", ""),
        (
            "<div class=x>Buy now, it is cheap; really, it is.</div><article><h1>Hi</h1><p>Yes</article>",
            "Hi\n\nYes",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
    ],
)
def test_small_pages(page, text):
    assert extract_article(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article("<p><b>Some words." * 30_000).count("Some words.") == 30_000
    assert extract_article("<div>" * 30_000 + "Deep." + "</span>" * 30_000) == "Deep."


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# ; = ' / p a li td tr h1 br body div svg article x.".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    for page in (
        "".join(fragments),
        "".join(f"<{fragment}>x</{fragments[0]}>" for fragment in fragments),
    ):
        assert extract_article(page) == extract_article(page).strip()


def test_preserves_columns_for_null_and_duplicate_pages(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None,), ("",), ("<p>x",), ("<p>x",)], "html string"),
        "TEXT",
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["html", *CONFLICTING_COLUMNS, "text"]
    assert [row.text for row in result_df.collect()] == ["", "", "x", "x"]
