"""Tests for HTML block parsing, labeller gradients, and text extraction from unseen synthetic pages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillworks.llm import block_labeller
from tillworks.llm.html_blocks import parse_blocks
from tillworks.llm.html_extraction import extract_main_text, fit_labeller
from tillworks.llm.page_examples import LayoutGenerator

FIRST_PARAGRAPH = "The council met on Tuesday to discuss the new bridge, which has been delayed for almost three years."
SECOND_PARAGRAPH = "Engineers said that the foundations were sound, and that work could resume in the spring."
ASIDE = "This sentence is as long and as fluent as any in the article, but it does not belong to it at all."
BODY = f"<h1>Bridge news</h1><p>{FIRST_PARAGRAPH}</p><h2>Next steps</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One<li>Two</ul>"
ARTICLE = "\n".join(
    ["Bridge news", FIRST_PARAGRAPH, "Next steps", SECOND_PARAGRAPH, "One", "Two"]
)
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/w>World</a><li><a href=/s>Sport</a></ul>"
)

LAYOUTS = [
    f"<header><h1>Daily Paper</h1><p>{ASIDE}</p></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments><h3>2 comments</h3><article><p>{ASIDE}</p></article></section></main>"
    f"<aside><p>{ASIDE}</p></aside><footer><p>{ASIDE}</p></footer>",
    f"<div class='cookie-banner'>{ASIDE}</div><div id=topMenu>{LINKS}</div><div class='wrap has-sidebar'>"
    f"<div class='post-content'>{BODY}</div><div class='sidebar left'><p>{ASIDE}</p></div></div>"
    f"<div class=site-footer>{ASIDE}</div>",
    f"<article>{BODY.replace('<h2>', f'<div class=ad-slot><p>{ASIDE}</p></div><h2>')}"
    f"<form><label>{ASIDE}</label><button>Send</button></form><div class=comment>{ASIDE}</div></article>",
    f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>© All rights reserved. <a>Contact</a></div>",
    f"<div class=x1>{ASIDE}</div><article>{BODY}</article><div class=x2><p>{ASIDE}</p></div>",
    f"<nav>{LINKS}</nav><article>{BODY.replace(SECOND_PARAGRAPH, f'<a href=/more>{SECOND_PARAGRAPH}</a>')}",
    BODY,
]


@pytest.fixture(scope="module")
def labeller(spark, real_dir):
    return fit_labeller(spark.read.parquet(f"{real_dir}/pages.parquet"))


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, html string, text string", rows)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&eacute;</p>e<br>f",
            ["a bc d &lt; éé", "e", "f"],
        ),
        (
            '<title>t</title><script>var a="</p>"</script><STYLE>p{}</STYLE>x<!-- <p>no -->y',
            ["xy"],
        ),
        ("<p title='a>b'>1 < 2 > 0<p>cut <a href=", ["1 < 2 > 0", "cut"]),
        ("<svg/>kept<svg><text>no</text></svg><script>never closed", ["kept"]),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, ["deep"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
    ids=["text", "scripts", "broken", "foreign", "deep", "overlong"],
)
def test_parse_blocks_extracts_text(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_paths_follow_implied_end_tags():
    blocks = parse_blocks("<div class='mainNav'><ul><li><a>a<li>b</div><p><b>c<p>d")
    assert [block.path for block in blocks] == [
        {"div", ".main", ".nav", "ul", "li", "a"},
        {"div", ".main", ".nav", "ul", "li"},
        {"p", "b"},
        {"p"},
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' \n\x1c&;a!-",
                "<p",
                "<li>",
                "</",
                "<!--",
                "<script>",
                "&#",
                "55296",
            ]
        )
    )
)
def test_arbitrary_markup_produces_non_empty_trimmed_blocks(fragments):
    blocks = parse_blocks("".join(fragments))
    assert all(
        block.text and block.text == " ".join(block.text.split()) for block in blocks
    )
    assert block_labeller.Features.of([blocks]).word_lengths.all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layout_generator = LayoutGenerator([])
    features = block_labeller.Features.of(
        [layout_generator.example()[0] for _ in range(3)]
    )
    initial_weights = block_labeller._init_weights(rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    forward_pass = block_labeller._ForwardPass(weights, features)
    upstream_gradient = rng.normal(size=len(forward_pass.logits))
    slots = {"path": features.path_slots, "word": features.word_slots}
    for name, gradient in forward_pass.gradients(upstream_gradient).items():
        perturbation = rng.normal(0, 1e-7, weights[name].shape)
        delta = (
            block_labeller._ForwardPass(
                weights | {name: weights[name] + perturbation}, features
            ).logits
            - forward_pass.logits
        ) @ upstream_gradient
        assert delta == pytest.approx(
            (gradient * perturbation[slots.get(name, ...)]).sum(), rel=1e-3
        )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    result = extract_main_text(
        pages(spark, [(page_id, html, "") for page_id, html in enumerate(LAYOUTS)]),
        labeller,
    )
    assert collect_sorted_rows(result, "page_id", "text") == [
        (page_id, ARTICLE) for page_id in range(len(LAYOUTS))
    ]


def test_handles_edge_case_rows(spark, labeller):
    long_html = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article><footer>{ASIDE}</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
        (None, long_html),
    ]
    pages_df = pages(spark, [(*row, "replaced") for row in rows])
    result = extract_main_text(pages_df, labeller)
    assert set(result.columns) == set(pages_df.columns) - {"html"}
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
        (None, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert collect_sorted_rows(result, "page_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = pages(spark, [])
    assert (
        extract_main_text(
            empty_df, fit_labeller(empty_df, layouts=10, steps=2)
        ).collect()
        == []
    )
