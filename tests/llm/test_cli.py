from __future__ import annotations

import os

from tallyhouse.llm import cli
from tallyhouse.llm.plans import read_table
from tallyhouse.llm.token_files import list_token_files


def test_archive_and_unarchive_round_trip(spark, small_dir, tmp_path):
    cli.main(
        [
            "archive",
            f"{small_dir}/pages.parquet",
            f"{tmp_path}/crawl",
            "--captured-at",
            "2025-01-02",
        ],
        spark,
    )
    cli.main(["unarchive", f"{tmp_path}/crawl", f"{tmp_path}/pages.parquet"], spark)
    restored, original = (
        sorted(read_table(spark, folder, "pages").collect())
        for folder in (tmp_path, small_dir)
    )
    assert restored == original


def test_tokenize_reads_keep_good_output_and_is_idempotent(spark, small_dir, tmp_path):
    labels_path = f"{small_dir}/labels.parquet"
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cli.main(
        [
            "keep-good",
            f"{small_dir}/documents.parquet",
            f"{tmp_path}/good",
            "--labels",
            labels_path,
        ],
        spark,
    )
    for _ in range(2):
        cli.main(
            [
                "tokenize",
                f"{tmp_path}/good",
                f"{tmp_path}/ids",
                "--tokenizer",
                tokenizer_path,
                "--end-id",
                "0",
            ],
            spark,
        )
    tokenized_count = sum(
        file.n_documents
        for file in list_token_files(spark, f"{tmp_path}/ids").collect()
    )
    assert 100 < tokenized_count == spark.read.parquet(f"{tmp_path}/good").count() < 200
