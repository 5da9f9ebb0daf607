"""Entry points that run each corpus operator on a directory of Parquet inputs with production settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    chat,
    decontamination,
    html_extraction,
    identifiers,
    quality_rules,
    sanitisation,
    warc,
)
from tallyhouse.llm.compression_classifier import CompressionClassifier
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.mixing import FairMix, cyclic_weights
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_classifier(documents: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return CompressionClassifier.fit(documents, labels.filter(~is_held_out()))


def build_training_mix(documents: DataFrame) -> FairMix:
    """Build a mix with a budget of 1.5x the corpus, source weights cycling through 3, 1, 2, and at most two epochs."""
    return FairMix(
        documents, cyclic_weights(documents, (3, 1, 2)), budget_ratio=1.5, max_epochs=2
    )


def tokenize_and_index(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, to shared scratch storage by default, and read them back to build a document index."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    vocabulary = Vocabulary.from_file(tokenizer_path, EOS_TOKEN_ID, by_word=True)
    token_files = write_token_files(
        documents,
        folder or new_scratch_path(documents.sparkSession, "tokens"),
        vocabulary,
    )
    return read_token_files(token_files, with_ids=False)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and index each page's payload."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(
        pages, new_scratch_path(spark, "archives"), captured_at=datetime.now(UTC)
    )
    return warc.build_capture_index(warc.read_archives(archives)).drop(
        "path", "offset", "length"
    )


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and failure bits, with the results of the base and prose policies."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents")
    )
    flagged = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(
        *leading_cols, *(name for name in flagged.columns if name not in leading_cols)
    )


def fair_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitisation.find_sensitive_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(sanitisation.TERM_KIND)).cast("long").alias("n_term"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages, html_extraction.fit_labeller(pages))


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, excluding those that are snapshots of another conversation."""
    rendered = chat.format_chats(read_table(spark, data_dir, "conversations"))
    spans = F.transform(
        "trained_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return rendered.withColumn("trained_spans", F.concat_ws(",", spans))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location in the token files and a checksum of the token ids read back."""
    return tokenize_and_index(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is in the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    scores = quality_classifier(documents, data_dir).score(documents)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(documents, benchmark)
