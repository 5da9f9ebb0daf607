"""The command line for corpora: each operator on its own, from a Parquet table to an output folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    chat,
    decontamination,
    html_extraction,
    jaccard_join,
    quality_rules,
    sanitisation,
    warc,
)
from tallyhouse.llm.compression_classifier import CompressionClassifier
from tallyhouse.llm.mixing import FairMix
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.session import get_spark_session
from tallyhouse.sources.scratch import releasing_scratch

Options = argparse.Namespace
Action = Callable[[SparkSession, Options], DataFrame | None]

PARSER = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
_COMMANDS = PARSER.add_subparsers(required=True, metavar="command")


def command(**option_types: Callable[[str], object]) -> Callable[[Action], Action]:
    """Offer a function as a command with these required options. A table that it returns is written as Parquet."""

    def offer(action: Action) -> Action:
        parser = _COMMANDS.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        parser.add_argument("input")
        parser.add_argument("output")
        for name, option_type in option_types.items():
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=option_type, required=True
            )
        parser.set_defaults(action=action)
        return action

    return offer


@command(captured_at=datetime.fromisoformat)
def archive(spark: SparkSession, options: Options) -> None:
    """Write pages as deduplicated web archives."""
    warc.write_archives(
        spark.read.parquet(options.input), options.output, options.captured_at
    )


@command()
def unarchive(spark: SparkSession, options: Options) -> DataFrame:
    """Read the sound responses in a folder of web archives as pages."""
    records = warc.read_archives(warc.list_archives(spark, options.input))
    page_id = F.coalesce("page_id", F.xxhash64("record_id")).alias("page_id")
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    return records.filter("record_type = 'response' AND error IS NULL").select(
        page_id, "url", html
    )


@command()
def extract(spark: SparkSession, options: Options) -> DataFrame:
    """Extract the main text of pages."""
    pages = spark.read.parquet(options.input)
    return html_extraction.extract_main_text(pages, html_extraction.fit_labeller(pages))


@command()
def measure(spark: SparkSession, options: Options) -> DataFrame:
    """Store the ledger of quality rules, with the verdicts of the prose policy."""
    return quality_rules.apply_policy(
        quality_rules.evaluate_rules(spark.read.parquet(options.input))
    )


@command(labels=str)
def keep_good(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the documents that a classifier fitted on the labels accepts."""
    documents = spark.read.parquet(options.input)
    return CompressionClassifier.fit(
        documents, spark.read.parquet(options.labels)
    ).keep_good(documents)


@command()
def sanitise(spark: SparkSession, options: Options) -> DataFrame:
    """Hide personal identifiers and the terms that give them away."""
    return sanitisation.sanitise(spark.read.parquet(options.input))


@command()
def deduplicate(spark: SparkSession, options: Options) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(spark.read.parquet(options.input))


@command(benchmark=str)
def decontaminate(spark: SparkSession, options: Options) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(
        spark.read.parquet(options.input), spark.read.parquet(options.benchmark)
    )


@command()
def format_chats(spark: SparkSession, options: Options) -> DataFrame:
    """Render the conversations that are no snapshot of another."""
    return chat.format_chats(spark.read.parquet(options.input))


@command(weights=str, budget_ratio=float, max_epochs=int)
def mix(spark: SparkSession, options: Options) -> DataFrame:
    """Mix the sources by a table of weights."""
    documents = spark.read.parquet(options.input)
    weights = spark.read.parquet(options.weights)
    return FairMix(
        documents, weights, options.budget_ratio, options.max_epochs
    ).documents()


@command(tokenizer=str, end_id=int)
def tokenize(spark: SparkSession, options: Options) -> None:
    """Write documents as token files."""
    vocabulary = Vocabulary.from_file(options.tokenizer, options.end_id)
    write_token_files(spark.read.parquet(options.input), options.output, vocabulary)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    options = PARSER.parse_args(arguments)
    spark = spark or get_spark_session(f"tallyhouse.llm {options.action.__name__}")
    with releasing_scratch(spark):
        result = options.action(spark, options)
        if result is not None:
            result.write.parquet(options.output)
