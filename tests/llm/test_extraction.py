"""Tests for main-text extraction. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import sites
from tests.llm.samples import collect_by_id, generate_text, with_conflicting_columns
from tickloom.llm import corpus, extraction, queries
from tickloom.llm.kernels.chain import LinearChainCRF, compute_marginals
from tickloom.llm.kernels.dom import leaf_blocks, markup_features

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
NOISE = generate_text("noise")
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main>BODY</main><aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>",
    f'<article>BODY<section id="comments"><h3>Replies</h3><article><p>{NOISE}</p></article></section></article>',
    f'<div class="cookie-notice">{NOISE}</div><div class="menu">{MENU}</div>'
    '<div class="post-body has-sidebar">BODY</div>',
    f"<form><div>{NOISE}</div><article>BODY<form><label>Mail</label><p>{NOISE}</form></article></form>",
    f"<div>{MENU}</div><div>BODY</div><div>{MENU}</div><div>© Site</div>",
]


def create_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


@pytest.fixture(scope="module")
def field(spark, data_root):
    return extraction.train_on_markup(
        corpus.read_table(spark, str(data_root / "sf0.01"), "pages")
    )


@given(
    st.lists(st.floats(-5, 5), min_size=1, max_size=6),
    st.lists(st.floats(-3, 3), min_size=4, max_size=4),
)
def test_viterbi_and_marginals_match_brute_force(scores, transitions):
    transitions = np.reshape(transitions, (2, 2))
    weights = {
        labels: np.exp(
            np.dot(labels, scores) + sum(transitions[step] for step in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(scores))
    }
    crf = LinearChainCRF(
        {str(i): score for i, score in enumerate(scores)}, transitions.tolist()
    )
    best_path = crf.decode([[name] for name in crf.weights])
    assert weights[tuple(best_path)] == pytest.approx(max(weights.values()))
    padded = np.array([*scores, 0.0])[:, None]
    marginals, transition_counts = compute_marginals(
        padded, np.arange(len(padded))[:, None] < len(scores), transitions
    )
    assert marginals[:-1, 0] == pytest.approx(
        np.average(list(weights), axis=0, weights=list(weights.values()))
    )
    self_transitions = [list(pairwise(labels)).count((1, 1)) for labels in weights]
    assert transition_counts[1, 1] == pytest.approx(
        np.average(self_transitions, weights=list(weights.values()))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>f &amp;lt; &#233;&#x41;",
            ["a bc d e", "f &lt; éA"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p hidden>h</p>x',
            ["x"],
        ),
        (
            '<p>a<button>Buy</button> b<span class="ad">c</span></p></div></p>d',
            ["a b", "d"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><![odd[ x ]]>1 < 2",
            ["a", "b", "c", "1 < 2"],
        ),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
    ],
    ids=["inline", "unseen", "controls", "lenient", "extreme"],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html.encode())] == texts


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <b> </div> <svg> <![ ]> <! < > & a <br/> <hr> </body>".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    blocks = leaf_blocks("".join(fragments).encode())
    assert all(
        block.text and block.box.start <= i < block.box.stop
        for i, block in enumerate(blocks)
    )
    assert len(markup_features(blocks)) == len(blocks)


def test_extracts_main_text_from_unseen_layouts(spark, field):
    lines = [
        generate_text(1, 9),
        generate_text(2),
        generate_text(3),
        "Short one.",
        generate_text(4),
    ]
    body = "<h1>{}</h1><p>{}</p><div class='advert'><p>AD</div><p>{}<ul><li>{}</ul><div>{}</div>".format(
        *lines
    )
    html_pages = [
        layout.replace("BODY", body.replace("AD", NOISE)) for layout in LAYOUTS
    ]
    assert collect_by_id(
        extraction.extract_main_text(create_pages_df(spark, html_pages), field), "text"
    ) == dict.fromkeys(range(5), "\n".join(lines))


def test_extracts_article_from_page_structure_without_markup_hints(spark, field):
    html_pages, articles = zip(
        *(
            sites.generate_page(layout, seed)
            for layout in sites.PAGE_LAYOUTS
            for seed in range(100, 120)
        )
    )
    actual = collect_by_id(
        extraction.extract_main_text(create_pages_df(spark, html_pages), field), "text"
    )
    assert sum(
        actual[page_id] == article for page_id, article in enumerate(articles)
    ) >= 0.95 * len(articles)


def test_comment_section_ends_at_next_heading_of_same_level(spark, field):
    html = f"<article><p>{generate_text(1)}<h2>Comments (1)</h2><h4>A reader</h4><p>{NOISE}<h2>Update</h2><p>{generate_text(2)}"
    assert (
        extraction.extract_main_text(create_pages_df(spark, [html]), field).first().text
        == f"{generate_text(1)}\nUpdate\n{generate_text(2)}"
    )


def test_supervised_training_learns_layout_without_markup_hints(spark):
    def make_labelled_page(seed):
        lines = [
            generate_text((seed, line))
            for line in range(random.Random(seed).randint(1, 6))
        ]
        return (
            seed,
            f"<p>Log in<p>Help<p>{'<p>'.join(lines)}<p>Back to top<p>Contact",
            "\n".join(lines),
        )

    pages_df = spark.createDataFrame(
        [*map(make_labelled_page, range(60)), (-1, None, "a")],
        "page_id long, html string, main_text string",
    )
    held_out_df = extraction.extract_main_text(
        pages_df.where("page_id >= 40"),
        extraction.train(pages_df.where("page_id < 40"), max_pages=30),
    )
    assert held_out_df.where("text = main_text").count() == 20


def test_keeps_null_empty_and_very_long_pages(spark, field):
    long_html = "<article>" + f"<p>{NOISE}" * 5000
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [None, "", "<html></html>", long_html, long_html]),
        "text main_text draw",
    )
    expected = ["", "", "", *["\n".join([NOISE] * 5000)] * 2]
    assert collect_by_id(
        extraction.extract_main_text(pages_df, extraction.train_on_markup(pages_df)),
        "text",
    ) == dict(enumerate(expected))


def test_empty_input_returns_default_model_and_no_rows(spark):
    empty_df = create_pages_df(spark, [])
    assert extraction.train_on_markup(empty_df) == extraction.DEFAULT_CRF
    assert (
        extraction.extract_main_text(empty_df, extraction.DEFAULT_CRF).collect() == []
    )


def test_report_returns_exact_article_text(spark, data_root):
    def extract_article(html):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    sf_dir = str(data_root / "sf0.1")
    expected = {
        page_id: extract_article(html)
        for page_id, html in collect_by_id(
            corpus.read_table(spark, sf_dir, "pages"), "html"
        ).items()
    }
    assert collect_by_id(queries.page_texts(spark, sf_dir), "text") == expected
