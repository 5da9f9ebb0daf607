"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.block_labeller import BlockLabeller, PageBatch
from tallyhouse.llm.html_blocks import Block, split_blocks
from tallyhouse.llm.html_extraction import extract_main_text, fit_labeller
from tallyhouse.llm.plans import read_table
from tests.llm.corpus import (
    collect_by_id,
    frame,
    generate_words,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{menu}</nav></header><div class="cookie-notice"><p>{long}</p></div>
        <main><article><header><h1>{title}</h1></header>{first}<aside>{short}</aside>{second}
        <section id="comments"><h2>{short}</h2><article><p>{long}</p></article></section></article></main>
        <aside><p>{long}</p></aside><form><label>{short}</label></form><footer><p>{short}</p></footer>""",
    "named": """<div id="top-menu">{menu}</div><div class="wrapper"><div class="postContent"><h1>{title}</h1>{first}
        <div class="advert">{short}</div>{second}</div><div class="sidebar"><p>{long}</p></div>
        <div class="comment"><p>{long}</p></div></div><div id="footer">{short}</div>""",
    "unnamed": """<div class="q7">{menu}</div><div class="k2"><h1>{title}</h1>{first}{second}</div><div>{menu}</div>""",
}


def extract_block_texts(html: str | None) -> list[str]:
    return [block.text for block in split_blocks(html)]


def generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    """Return the HTML of a random page and its expected main text."""

    def generate_sentence(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words))) + "."

    title = generate_sentence(3, 9)
    sections = [
        [generate_sentence(2, 90) for _ in range(rng.randint(1, 5))] for _ in range(2)
    ]
    first, second = (
        "".join(f"<p>{text}</p>" for text in section) for section in sections
    )
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/">{word}</a>' for word in generate_words(rng, 5))
        + "</ul>"
    )
    boilerplate = {
        "menu": menu,
        "short": generate_sentence(2, 8),
        "long": generate_sentence(30, 60),
    }
    html = layout.format(title=title, first=first, second=second, **boilerplate)
    return html, "\n\n".join([title, *sections[0], *sections[1]])


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p> a&amp;b \n&nbsp;&#233;<b>c</b> d<br>e &lt;p&gt;</p>", ["a&b éc d e <p>"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>x<svg><g>s</g></svg>y",
            ["xy"],
        ),
        (
            "<p><b>one<br><p>two</p></b></span><div>three<p>four</p>five</div>",
            ["one", "two", "three", "four", "five"],
        ),
        ('<p hidden>a</p><div style="display: none"><p>b</div><p>c', ["c"]),
        ("\ufeff<![odd[ x ]]>plain & simple < text", ["plain & simple < text"]),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
        (None, []),
    ],
    ids=range(7),
)
def test_blocks_contain_only_visible_text(html, expected):
    assert extract_block_texts(html) == expected


def test_block_path_ends_at_innermost_enclosing_element():
    html = '<form><main class="has-sidebar mainText"><ul><li><a>one</a><li><a>two</a> three</ul>'
    assert split_blocks(html) == [
        Block(("main", ".main", ".text", "ul", "li", "a"), "one", 1.0),
        Block(("main", ".main", ".text", "ul", "li"), "two three", 1 / 3),
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<a |>|<|</|<!|<![|<!--|&#|&#1;|<li>|<td/>|'|x| |\x1c|\x00".split(
                "|"
            )
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_labeller_handles_arbitrary_markup(fragments):
    blocks = split_blocks("".join(fragments))
    assert [len(labels) for labels in BlockLabeller().is_main_text([[], blocks])] == [
        0,
        len(blocks),
    ]


def test_gradients_match_finite_differences():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    pages = [
        split_blocks(generate_page(layout, rng)[0]) for layout in LAYOUTS.values()
    ] + [[]]
    batch = PageBatch(pages)
    labels = np_rng.choice([0, 1, np.nan], sum(map(len, pages)))
    model = BlockLabeller(dtype=np.float64)
    for weights in model.weights.values():
        weights += np_rng.normal(0, 0.2, weights.shape)
    for name, gradient in model.loss_and_gradients(batch, labels)[1].items():
        step = np_rng.normal(0, 1e-6, gradient.shape)
        model.weights[name] += step
        loss_plus = model.loss_and_gradients(batch, labels)[0]
        model.weights[name] -= 2 * step
        loss_minus = model.loss_and_gradients(batch, labels)[0]
        model.weights[name] += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )


def test_model_uses_long_range_bidirectional_context():
    rng = random.Random(2)

    def generate_example() -> tuple[list[Block], list[bool]]:
        """Return blocks and labels for identical paragraphs, where only those between two markers are main text."""
        before, within, after = (
            [Block(("p",), "same", 0.0)] * rng.randint(1, 12) for _ in range(3)
        )
        has_start = rng.random() < 0.7
        has_end = rng.random() < 0.7
        head = before + [Block(("h1",), "same", 0.0)] * has_start
        tail = [Block(("h6",), "same", 0.0)] * has_end + after
        return head + within + tail, [False] * len(head) + [
            has_start and has_end
        ] * len(within) + [False] * len(tail)

    def generate_batches():
        while True:
            pages, labels = zip(*(generate_example() for _ in range(16)))
            yield PageBatch(pages), np.concatenate(labels).astype(float)

    model = BlockLabeller()
    model.train(generate_batches(), 200)
    pages, labels = zip(*(generate_example() for _ in range(50)))
    assert (
        tuple(predictions.tolist() for predictions in model.is_main_text(pages))
        == labels
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(spark, labeller, layout):
    rng = random.Random(3)
    examples = [generate_page(LAYOUTS[layout], rng) for _ in range(100)]
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, html) for page_id, (html, _) in enumerate(examples)],
    )
    extracted = collect_by_id(extract_main_text(pages_df, labeller), "page_id")
    assert (
        sum(
            extracted[page_id].text == text
            for page_id, (_, text) in enumerate(examples)
        )
        >= 95
    )


def test_extracts_exact_article_text_from_unseen_corpus_pages(
    spark, labeller, medium_dir
):
    pages_df = read_table(spark, medium_dir, "pages")
    extracted = collect_by_id(extract_main_text(pages_df, labeller), "page_id")
    for page in pages_df.collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        assert extracted[page.page_id].text == "\n\n".join(extract_block_texts(article))


def test_handles_nulls_duplicates_and_very_large_pages(spark, labeller):
    sentence = "One more line of this very long story 😀."
    long_page = f"<article>{f'<p>{sentence}' * 20_000}"
    deep_page = f"<article>{'<div>' * 50_000}<p>{sentence}"
    rows = [
        (1, "u", None),
        (1, "u", None),
        (None, None, ""),
        (2, "u", long_page),
        (3, "u", deep_page),
    ]
    extracted = (
        extract_main_text(
            with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)), labeller
        )
        .orderBy("page_id")
        .collect()
    )
    assert extracted[:3] == [(None, None, "", 0), (1, "u", "", 0), (1, "u", "", 0)]
    assert [row.text.count(sentence) for row in extracted[3:]] == [20_000, 1]
    assert extracted[4].n_chars == len(sentence)


def test_training_does_not_depend_on_partitioning(spark, small_dir):
    pages_df = read_table(spark, small_dir, "pages")
    baseline, repartitioned = (
        fit_labeller(df, sample_pages=20, n_batches=5)
        for df in (pages_df, pages_df.repartition(5))
    )
    assert all(
        np.array_equal(baseline.weights[name], repartitioned.weights[name])
        for name in baseline.weights
    )
