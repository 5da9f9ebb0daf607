"""Weakly supervised training data for the block labeller, generated from unannotated pages.

The markup of many pages identifies the main content and the boilerplate, which provides weak labels. Examples are
then augmented with label-preserving transforms: injecting boilerplate, randomising the article's markup, or masking
all informative markers. This helps the network generalise beyond the few layouts in the sample, and teaches it to
rely on words, links and neighbouring blocks when the markup is uninformative.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.block_labeller import PageBatch
from tallyhouse.llm.html_blocks import Block

# Markers that identify page sections: tag names, and dot-prefixed tokens from class, id and role attributes.
BOILERPLATE_TAGS = (
    "nav",
    "header",
    "footer",
    "aside",
    "form",
    "menu",
    "dialog",
    "button",
)
BOILERPLATE_CLASSES = tuple(
    """.nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination .pager .toolbar .skip
    .header .masthead .topbar .footer .contentinfo .copyright .legal .disclaimer
    .sidebar .side .aside .complementary .widget .related .recommended .trending .tags
    .notice .cookie .cookies .consent .gdpr .banner .alert .popup .modal .dialog
    .ad .ads .advert .adverts .advertisement .sponsor .sponsored .promo
    .form .search .login .signup .subscribe .newsletter .share .sharing .social
    .comment .comments .reply .replies .respond .discussion""".split()
)
ARTICLE_MARKERS = (
    "article",
    "main",
    ".article",
    ".main",
    ".content",
    ".post",
    ".entry",
    ".story",
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Tag paths that wrap text within a section, followed by markup that carries no label signal.
LEAF_PATHS = tuple(
    tuple(tags.split())
    for tags in (
        *HEADING_TAGS,
        *("", "span", "p", "p b", "p em", "ul li", "ol li", "dl dd"),
        *("blockquote p", "pre code", "table tbody tr td", "figure figcaption"),
    )
)
CONTAINER_TAGS = ("div", "div", "section", "ul", "p")
NEUTRAL_MARKERS = (
    "div",
    "section",
    ".container",
    ".wrapper",
    ".inner",
    ".row",
    ".col",
    ".page",
    ".body",
    ".text",
)

_LEAF_TAGS = frozenset(tag for leaf in LEAF_PATHS for tag in leaf)
_BOILERPLATE_MARKERS = frozenset(BOILERPLATE_TAGS + BOILERPLATE_CLASSES)
_INFORMATIVE_MARKERS = _BOILERPLATE_MARKERS.union(ARTICLE_MARKERS)
_PROSE_TAGS = frozenset(("p", "blockquote", "pre", *HEADING_TAGS))

Example = list[tuple[Block, float]]


def generate_weak_labels(
    pages: Sequence[Sequence[Block]], min_template_pages: int = 3
) -> list[Example]:
    """Label each block as main text (1), boilerplate (0) or unknown (NaN).

    Article markers determine the labels on pages that have them. On other pages, link-heavy blocks and non-prose
    texts that appear on at least `min_template_pages` pages are boilerplate, and the remaining paragraphs, headings
    and long texts are main text unless they are repeated that often too.
    """
    page_counts = Counter(
        text for page in pages for text in {block.text for block in page}
    )

    def label_block(block: Block, markers: Sequence[str]) -> float:
        if _is_boilerplate(block):
            return 0.0
        if markers:
            return float(_has_any_marker(block, markers))
        is_prose = not _PROSE_TAGS.isdisjoint(block.path) or len(block.text) > 200
        if block.link_share > 0.5 or page_counts[block.text] >= min_template_pages:
            return math.nan if is_prose and block.link_share <= 0.5 else 0.0
        return 1.0 if is_prose else math.nan

    return [
        [(block, label_block(block, markers)) for block in page]
        for page in pages
        for markers in [_find_article_markers(page)]
    ]


def generate_training_batches(
    examples: Sequence[Example], pages_per_batch: int, seed: int
) -> Iterator[tuple[PageBatch, np.ndarray]]:
    """Yield batches of randomly sampled examples indefinitely, augmenting most of the examples."""
    rng = random.Random(seed)
    texts = [block.text for example in examples for block, _ in example]

    def sample_example() -> Example:
        example = rng.choice(examples)
        random_value = rng.random()
        if random_value < 0.3:
            return example
        if random_value < 0.45:
            return _mask_markers(example)
        return _inject_boilerplate(_augment_markup(example, rng), texts, rng)

    while True:
        batch = [sample_example() for _ in range(pages_per_batch)]
        labels = np.array([label for example in batch for _, label in example])
        yield PageBatch([[block for block, _ in example] for example in batch]), labels


def _has_any_marker(block: Block, markers: Sequence[str]) -> bool:
    return any(marker in block.path for marker in markers)


def _is_boilerplate(block: Block) -> bool:
    markers = _BOILERPLATE_MARKERS.intersection(block.path)
    is_title = (
        markers <= {"header", ".header"}
        and "article" in block.path
        and "h1" in block.path
    )
    return bool(markers) and not is_title


def _find_article_markers(page: Sequence[Block]) -> Sequence[str]:
    """Return the most specific set of article markers that matches the page, if any."""
    candidates = [block for block in page if not _is_boilerplate(block)]
    for markers in (("article",), ARTICLE_MARKERS):
        if any(_has_any_marker(block, markers) for block in candidates):
            return markers
    return ()


def _with_path(block: Block, *segments: str) -> Block:
    return block._replace(path=tuple(dict.fromkeys(segments)))


def _mask_markers(example: Example) -> Example:
    return [
        (
            _with_path(
                block,
                *(
                    "div" if segment in _INFORMATIVE_MARKERS else segment
                    for segment in block.path
                ),
            ),
            label,
        )
        for block, label in example
    ]


def _augment_markup(example: Example, rng: random.Random) -> Example:
    """Randomise the article's markup and link density, add page wrappers, and sometimes drop the boilerplate."""
    wrapper = rng.sample(NEUTRAL_MARKERS, rng.randint(0, 2))
    markers = rng.sample(ARTICLE_MARKERS, rng.randint(1, 4)) + rng.sample(
        NEUTRAL_MARKERS, rng.randint(0, 2)
    )
    drop_boilerplate = rng.random() < 0.3
    augmented = []
    for block, label in example:
        if label == 1:
            leaf = rng.choice(LEAF_PATHS) if rng.random() < 0.5 else ("p",)
            if leaf == ("h1",) and rng.random() < 0.5:
                leaf = ("article", rng.choice(("header", ".header")), "h1")
            link_share = rng.random() ** 2 if rng.random() < 0.2 else block.link_share
            augmented.append(
                (
                    _with_path(
                        block._replace(link_share=link_share), *wrapper, *markers, *leaf
                    ),
                    label,
                )
            )
        elif not drop_boilerplate:
            augmented.append((_with_path(block, *wrapper, *block.path), label))
    return augmented or example


def _inject_boilerplate(
    example: Example, texts: Sequence[str], rng: random.Random
) -> Example:
    """Insert marked boilerplate before, after and within page sections. Its text may be prose, like user comments.

    Some blocks inserted into the article get only neutral markers and are labelled as main text, so the marker is
    the only feature that separates the two classes.
    """
    augmented = list(example)
    for _ in range(rng.randint(0, 10)):
        insert_index = rng.choice(
            (0, len(augmented), *rng.choices(range(len(augmented)), k=3))
        )
        context_block, context_label = rng.choice(example)
        parent_path = [
            segment for segment in context_block.path if segment not in _LEAF_TAGS
        ]
        if context_label == 1 and rng.random() < 0.25:
            markers = (rng.choice(CONTAINER_TAGS), rng.choice(NEUTRAL_MARKERS))
            is_link = False
        else:
            class_markers = (
                rng.choice(CONTAINER_TAGS),
                rng.choice(BOILERPLATE_CLASSES),
            )
            markers = (
                (rng.choice(BOILERPLATE_TAGS),) if rng.random() < 0.2 else class_markers
            )
            is_link = rng.random() < 0.1
        for _ in range(rng.choice((1, 1, 1, 3))):
            leaf = (
                (*rng.choice(LEAF_PATHS), "a")
                if is_link
                else rng.choice((("p",), rng.choice(LEAF_PATHS)))
            )
            block = _with_path(
                Block((), rng.choice(texts), float(is_link)),
                *parent_path,
                *markers,
                *leaf,
            )
            augmented.insert(insert_index, (block, float(not _is_boilerplate(block))))
    return augmented
