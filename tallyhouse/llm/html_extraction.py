"""Extract the main text of web pages with a recurrent block labeller."""

from __future__ import annotations

import json
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches, slice_batches
from tallyhouse.llm.block_labeller import BlockLabeller
from tallyhouse.llm.block_supervision import (
    generate_training_batches,
    generate_weak_labels,
)
from tallyhouse.llm.html_blocks import Block, split_blocks

PAGES_PER_BATCH = 16
MAX_EXAMPLE_BLOCKS = 96
MAX_EXAMPLE_CHARS = 400


def fit_labeller(
    pages: DataFrame, sample_pages: int = 1000, n_batches: int = 500, seed: int = 0
) -> BlockLabeller:
    """Train a labeller on `pages` (`page_id`, `html`), using weak labels derived from their markup.

    The sample is limited to the `sample_pages` pages with the lowest id hashes. Each contributes at most
    `MAX_EXAMPLE_BLOCKS` blocks from its start and end, truncated to their last `MAX_EXAMPLE_CHARS` characters.
    Training is deterministic for the same pages and seed. If the sample has no text, the labeller learns only
    common markup patterns.
    """
    hashed = pages.select(
        F.xxhash64(F.lit(seed), "page_id").alias("draw"),
        F.make_valid_utf8("html").alias("html"),
    )
    sampled = hashed.join(
        F.broadcast(hashed.select("draw").orderBy("draw").limit(sample_pages)),
        "draw",
        "left_semi",
    )
    excerpts = (
        map_batches(sampled, _excerpt_batches, "blocks string")
        .orderBy("blocks")
        .limit(sample_pages)
        .collect()
    )
    sample = [
        [Block(tuple(path), *rest) for path, *rest in json.loads(row.blocks)]
        for row in excerpts
    ]

    examples = generate_weak_labels(
        [page for page in sample if page] or [[Block(("article", "p"), "Text.", 0.0)]]
    )
    labeller = BlockLabeller(seed)
    labeller.train(
        generate_training_batches(examples, PAGES_PER_BATCH, seed), n_batches
    )
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its `n_chars` for every row of `pages`, without a shuffle.

    Blocks labelled as main text are concatenated in page order, separated by blank lines. Pages are parsed in full,
    even if large or malformed. Null HTML or a page without main text yields an empty string. Null ids, null URLs
    and duplicate rows pass through, and other columns are ignored. Empty input returns no rows.
    """
    pages = pages.select("page_id", "url", F.make_valid_utf8("html").alias("text"))
    extracted = map_batches(
        pages, partial(_extract_text_batches, labeller=labeller), pages.schema
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _excerpt_batches(batches: Batches) -> Batches:
    def serialize_excerpt(html: str | None) -> str:
        blocks = split_blocks(html)
        del blocks[MAX_EXAMPLE_BLOCKS // 2 : -MAX_EXAMPLE_BLOCKS // 2]
        return json.dumps(
            [block._replace(text=block.text[-MAX_EXAMPLE_CHARS:]) for block in blocks]
        )

    for batch in slice_batches(batches, "html"):
        yield pa.record_batch(
            {"blocks": [serialize_excerpt(html) for html in batch["html"].to_pylist()]}
        )


def _extract_text_batches(batches: Batches, labeller: BlockLabeller) -> Batches:
    for batch in slice_batches(batches, "text"):
        pages = [split_blocks(html) for html in batch["text"].to_pylist()]
        main_blocks = map(compress, pages, labeller.is_main_text(pages))
        texts = pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
            batch["text"].type,
        )
        yield batch.set_column(2, "text", texts)
