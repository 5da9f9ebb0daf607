"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

    spark-submit --py-files tallyhouse.zip corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's output. All but the last preserve the input columns, including extra ones.
Null text is treated as empty: it is scored, but is never considered a duplicate or contaminated, and is excluded
from the mix. From the second stage on, rows with a null id are dropped and ids are deduplicated. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import plans
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.session import get_spark_session
from tallyhouse.sources.scratch import releasing_scratch, new_scratch_path
from tallyhouse.sources.stored import StoredTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier."""
    return plans.quality_classifier(docs, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two rows."""
    return plans.build_training_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files and return its location and checksum, read back from those files."""
    return plans.tokenize_and_index(docs, folder)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token file index.

    Each stage is checkpointed as Parquet under `output`, which defaults to a shared scratch path. Token files are
    written to its `tokens` subfolder. A rerun with the same `output` resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(write_tokens, folder=f"{output}/tokens")
        stage_table = StoredTable(spark, f"{output}/{name}")
        stage_table.create_if_absent(partial(stage, spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for each stage's result and the token files"
    )
    args = parser.parse_args()
    spark = get_spark_session("corpus pipeline")
    with releasing_scratch(spark):
        print(f"{run(spark, args.input, args.output).count()} documents tokenized")


if __name__ == "__main__":
    main()
