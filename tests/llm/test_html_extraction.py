"""Test HTML block parsing, the linear-chain CRF, and text extraction on synthetic and sample pages."""

import html
import random
import re
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pulseward.llm import html_extraction
from pulseward.llm.crf import LinearChainCrf, ChainStep, fit_crf
from pulseward.llm.html_blocks import HtmlPage
from pulseward.llm.tables import read_corpus_table
from tests.llm.support import (
    collect_and_check_passthrough,
    prose,
    with_clashing_columns,
)
from tests.support import data_dir

FRAGMENTS = '<p> </p> <h1> </h1> <article> </div> <td> <a href> </a> <br> <title> <![x <!-- <? < > &#x " a'.split()
TAGS_WITH_ATTRIBUTES = [
    "<div class>",
    "<a href=x>",
    "<b hidden>",
    "<b class=ad>",
    "</b x>",
]


def generate_page(rng):
    """Return a synthetic HTML page with assorted boilerplate, along with its expected main text."""
    blocks = [
        prose(rng, 5),
        *(f"{prose(rng, rng.randint(8, 60))}." for _ in range(rng.randint(2, 6))),
    ]
    comments = "".join(
        f"<div class='comment'><b>{prose(rng, 1)}</b><p>{prose(rng, 25)}.</p></div>"
        for _ in range(3)
    )
    page = f"""<title>{blocks[0]}</title><div id="cookieNotice">{prose(rng, 14)}.</div>
        <nav><a href=/>{prose(rng, 1)}</a> <a href=/a>{prose(rng, 1)}</a></nav>
        <article><header><h1>{blocks[0]}</h1></header><p>{blocks[1]}<div class="ad">{prose(rng, 15)}.</div>
        <p>{"<p>".join(blocks[2:])}</article><section id="comments">{comments}</section>
        <aside><h3>{prose(rng, 2)}</h3><p>{prose(rng, 20)}.</aside><form><label>{prose(rng, 2)}</label></form>
        <footer>&copy; {prose(rng, 9)}.</footer>"""
    return {"html": page, "main_text": "\n\n".join(blocks)}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;&#233;&#x41; <p>d<br>e<br> <br>f</div></p>g",
            ["a bc &éA", "d e", "f", "g"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->a &lt;b&gt; 1 < 2',
            ["a <b> 1 < 2"],
        ),
        (
            "<svg><svg></svg><text>no</text></svg><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            ["a", "b", "c", "d"],
        ),
        ("<div>" * 20_000 + "deep" + "</section>" * 20_000, ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["� A"]),
        ("<![x]>a<![if !IE]>b " + "<a " * 50_000, ["ab"]),
        (
            "<p>a<span hidden>no<span>no</span>no</span> <img hidden>b<i style='display: none'>no<p>c",
            ["a b", "c"],
        ),
        (
            "<div> <span class=ad>a <span>b</span> c</span>d</div><p>e <span class=ad>f</span>",
            ["a b c", "d", "e f"],
        ),
    ],
    ids=[
        "empty",
        "flow",
        "unseen",
        "implied ends",
        "deep",
        "endless references",
        "cut off",
        "hidden",
        "inline box",
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    page = HtmlPage(markup)
    assert [block.text for block in page.blocks] == blocks and len(page.steps()) == len(
        blocks
    )


@pytest.mark.parametrize(
    ("markup", "landmarks"),
    [
        (
            '<div class="layout has-sidebar"><article class="post tag-social comments-open">x',
            {"content"},
        ),
        ('<div id="maincontent"><div id="commentlist">x', {"content", "comment"}),
        ('<div class="shadow download address">x', set()),
        ('<main><section id="search-the-index"><h3 id="social-history">x', {"content"}),
        ('<article><div class="banner">x', {"content", "advert"}),
        ('<div class="widget">x', {"side"}),
        ('<div class="widget"><h1>Head</h1></div><div class="widget">x', set()),
        ("<form>x", {"form"}),
        ("<form>" + "<p>The whole page is one form." * 20, set()),
    ],
    ids=[
        "states",
        "compounds",
        "other words",
        "anchors",
        "banner",
        "widget",
        "page of widgets",
        "form",
        "page form",
    ],
)
def test_infers_landmarks_from_ancestor_tags_and_attributes(markup, landmarks):
    assert HtmlPage(markup).blocks[-1].element.landmarks == landmarks


def test_article_element_takes_precedence_over_main():
    assert HtmlPage(
        "<nav>a</nav><main><article>b</article><div>c</div></main>"
    ).marked_article() == [False, True, False]
    assert HtmlPage("<nav>a</nav><main>b</main>").marked_article() == [False, True]


@given(st.lists(st.sampled_from([*FRAGMENTS, " ", *TAGS_WITH_ATTRIBUTES]), max_size=30))
def test_malformed_markup_yields_valid_blocks_and_steps(fragments):
    page = HtmlPage("".join(fragments))
    assert len(page.steps()) == len(page.blocks) and all(
        block.text == block.text.strip() != "" for block in page.blocks
    )


def test_viterbi_matches_exhaustive_search():
    rng = random.Random(0)
    for _ in range(50):
        transitions = [
            [[rng.gauss() for _ in range(2)] for _ in range(2)] for _ in range(2)
        ]
        model = LinearChainCrf({name: rng.gauss() for name in "abcdef"}, transitions)
        chain = [
            ChainStep([name], rng.randrange(2)) for name in "abcdef"[: rng.randrange(7)]
        ]

        def score(labels):
            transition_score = sum(
                transitions[step.link][a][b]
                for step, (a, b) in zip(chain[1:], pairwise(labels))
            )
            return transition_score + sum(
                model.weights[step.features[0]]
                for step, label in zip(chain, labels)
                if label
            )

        assert tuple(model.decode(chain)) == max(
            product([False, True], repeat=len(chain)), key=score
        )


def test_crf_learns_labels_that_depend_only_on_transitions():
    chains = [
        [
            ChainStep([first], 0),
            ChainStep(["plain"], 0),
            ChainStep(["plain"], 1),
            ChainStep(["plain"], 0),
        ]
        for first in ("on", "off")
    ]
    labels = [[True, True, False, False], [False, False, True, True]]
    assert (
        list(map(fit_crf(chains * 20, labels * 20, links=2).decode, chains)) == labels
    )


@pytest.mark.side_by_side
def test_extracts_held_out_pages_with_and_without_landmarks(spark):
    rng = random.Random(0)
    train_df, holdout_df = (
        spark.createDataFrame(
            pa.Table.from_pylist([generate_page(rng) for _ in range(40)])
        )
        for _ in range(2)
    )
    model = html_extraction.fit(
        train_df.union(html_extraction.strip_landmarks(train_df))
    )
    result = html_extraction.extract_main_text(
        holdout_df.union(html_extraction.strip_landmarks(holdout_df)), model
    ).collect()
    assert [row.text for row in result] == [row.main_text for row in result]
    assert sorted(
        html_extraction.label_by_markup(holdout_df.select("html")).collect()
    ) == sorted(holdout_df.collect())


@pytest.mark.side_by_side
def test_extracts_sample_pages_and_edge_case_rows(spark):
    pages_df = read_corpus_table(spark, data_dir("sf0.01"), "pages")
    model = html_extraction.fit(html_extraction.label_by_markup(pages_df, max_pages=50))
    for row in html_extraction.extract_main_text(pages_df, model).collect():
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(segment).split())
            for segment in segments
            if segment.strip()
        )

    sentence = "A sentence that is long enough to be taken for prose by any reader."
    long_page = f"<article><h1>Head</h1>{f'<p>{sentence}' * 20_000}</article>"
    edge_case_df = spark.createDataFrame(
        pa.table({"html": [None, "", "<", long_page, long_page], "text": ["old"] * 5})
    )
    text_by_html = {
        row["html"]: row["text"]
        for row in collect_and_check_passthrough(
            html_extraction.extract_main_text(
                with_clashing_columns(edge_case_df), model
            )
        )
    }
    assert (text_by_html[None], text_by_html[""], text_by_html[long_page]) == (
        "",
        "",
        "\n\n".join(["Head", *[sentence] * 20_000]),
    )


@pytest.mark.side_by_side
def test_handles_unlabelled_training_data_and_empty_input(spark):
    pages_df = spark.sql("SELECT '<p>text' AS html, string(NULL) AS main_text")
    model = html_extraction.fit(
        pages_df.union(html_extraction.label_by_markup(pages_df))
    )
    assert html_extraction.extract_main_text(pages_df, model).first().text == ""
    assert html_extraction.extract_main_text(pages_df.limit(0), model).collect() == []
