import html
import re

import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from fleetfuel.llm import queries
from fleetfuel.llm.html_text import extract_main_text, extract_article_text
from tests.builders import values
from tests.llm.support import collect_by_id

# All test pages are synthetic.
FIRST_PARAGRAPH = (
    "The ferry left at dawn, crossed the strait, and reached the island before noon."
)
SECOND_PARAGRAPH = "Nobody on board, not even the cook, had seen such calm water."
COMMENT_TEXT = (
    "Well, I disagree, strongly, with all of this, and, frankly, so should you. " * 5
)
ARTICLE_HTML = f"<h1>Calm water</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_WITHOUT_H1 = ARTICLE_HTML.replace("h1", "h2")
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you may like</a>'
    for n in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div><div><p>Short teaser.</p></div><div>{ARTICLE_HTML}</div><div><a href='/'>{COMMENT_TEXT}</a></div></div>",
        f"<main>{ARTICLE_HTML}<section id='readerComments'><article><p>{COMMENT_TEXT}</p></article></section></main>",
        f"<div class='cookie-notice'>{COMMENT_TEXT}</div><div class='sidebar-left layout'><div>{ARTICLE_HTML}</div></div>",
        f"<div id=masthead><h1>Site</h1></div><div class='has-sidebar tag-social'>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
        f"<form><div>{ARTICLE_HTML}</div><form><label>Search</label><button>Go</button></form></form>",
        f"<article><header><h1>Calm water</h1></header><div><p>{FIRST_PARAGRAPH}</div><aside>Ad</aside><p>{SECOND_PARAGRAPH}</article>",
        f"<h1>Calm water</h1><div><p>{FIRST_PARAGRAPH}</p></div><div class=ad>{COMMENT_TEXT}</div><div><p>{SECOND_PARAGRAPH}</p></div>",
        f"<div>{COMMENT_TEXT}</div><article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><p hidden>x<p style='display: none'>y</article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>Calm water<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<title>x</title><script>write('</p>')</script><style>p {{}}</style></div><!-- <p>no -->{ARTICLE_HTML}<!-- open",
        f"<div class=content-sidebar-wrap><div>{ARTICLE_WITHOUT_H1}</div><div class=sidebar>{COMMENT_TEXT}</div></div>",
        f"<main><div class=content-sidebar-wrap>{ARTICLE_WITHOUT_H1}<p class=ad>Buy this.</p></div></main>",
        f"<article class='post social-policy'>{ARTICLE_WITHOUT_H1}<div class=share><a href=/>Share</a> this</div></article>",
        f"<div class='article-body paywall'>{ARTICLE_WITHOUT_H1}<span class=ad>Advertisement</span></div>",
        f"<form><div>{ARTICLE_WITHOUT_H1}</div></form>",
        f"<div>{ARTICLE_WITHOUT_H1}</div><div id=comments>{f'<div class=comment-body>{COMMENT_TEXT}</div>' * 50}</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert (
        extract_article_text(page)
        == f"Calm water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B &#x1F600;&nbsp;\n&lt;i&gt; un<b>broken</b> <a href=x>link<p>next<span class=ad>!</span></p>"
    assert extract_article_text(page) == "A&B 😀 <i> unbroken link\nnext!"


@pytest.mark.parametrize(
    "paragraph",
    [
        '<p>It closed at <span class="share-price">41.20</span> on Monday.</p>',
        '<p>See the <a class="related-link">earlier report</a> for details.</p>',
        '<pre><code><span class="hljs-comment"># a remark in code</span></code></pre>',
        f'<section id="related-work"><p>{FIRST_PARAGRAPH}</p></section>',
        '<table><tr><td class="share-price">41.20</td></tr></table>',
    ],
)
def test_preserves_article_text_with_boilerplate_like_class_or_id(paragraph):
    assert extract_article_text(f"<div>{ARTICLE_HTML}{paragraph}</div>").split("\n")[
        3:
    ] == [re.sub("<.*?>", "", paragraph)]


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(25, 400), st.integers(0, 9), st.booleans()),
            min_size=1,
        ),
        min_size=2,
    )
)
def test_selects_highest_scoring_container_after_link_density_penalty(containers):
    page, scores, texts = "", [], []
    for container in containers:
        paragraphs = [
            ("," * commas).ljust(length, "x") for length, commas, _ in container
        ]
        tags = ["<p><a>" if is_link else "<p>" for _, _, is_link in container]
        page += (
            "<section>" * 5
            + f"<div>.</div><div>{''.join(map(str.__add__, tags, paragraphs))}"
            + "</section>" * 5
        )
        link_density = sum(length for length, _, is_link in container if is_link) / sum(
            map(len, paragraphs)
        )
        scores.append(
            (1 - link_density)
            * sum(1 + commas + min(length / 100, 3) for length, commas, _ in container)
        )
        texts.append("\n".join(paragraphs))
    assume(max(scores) > 0.5)
    assert extract_article_text(page) in [
        text for text, score in zip(texts, scores) if score > max(scores) - 1e-9
    ]


def test_breaks_ties_between_separate_articles_by_document_order():
    assert (
        extract_article_text(
            "<div><article>one</article></div><div><article>two</article></div>"
        )
        == "one"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> <li> <td> <nav> <![x <! <? & &# < > ' x".split()
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    assert all(
        line == line.strip()
        for line in extract_article_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize("piece", ["<a ", '<a x="', "<!--", "</", "<script>", "9"])
def test_parses_long_unclosed_markup_in_linear_time(piece):
    assert extract_article_text("<p>text &#" + piece * 300_000).startswith("text")


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (None, "plain"),
        (None, "plain"),
    ]
    rows += [(4, "<div>" * 20_000 + "deep"), (5, f"<p>{FIRST_PARAGRAPH}" * 20_000)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    assert values(extract_main_text(pages_df), "page_id", "text") == [
        *[(None, "plain")] * 2,
        *((page_id, "") for page_id in (1, 2, 3)),
        (4, "deep"),
        (5, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_extracts_article_from_every_sample_page(
    spark, corpus_dir, corpus_table
):
    expected = {}
    for page in corpus_table("pages").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page.pop("html"))[1].replace(
            "<b>", ""
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        expected[page["page_id"]] = page | {"text": text, "n_chars": len(text)}
    assert collect_by_id(queries.page_texts(spark, corpus_dir), "page_id") == expected
