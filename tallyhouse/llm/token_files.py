"""Read and write a tokenized corpus as binary files that support random access to individual tokens.

A file is a sequence of little-endian 64-bit words: a magic number, the document count, the document ids, their token
offsets followed by the total token count, and the tokens as directly addressable codes (DACs).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import files
from tallyhouse.llm.addressable_codes import WORD, AddressableCodes
from tallyhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from tallyhouse.llm.frames import with_running_totals
from tallyhouse.llm.tokenization import Vocabulary
from tallyhouse.sources.filesystem import qualify_path
from tallyhouse.sources.scratch import materialize_lookup

MAGIC = b"TOKDAC01"


class TokenFile:
    """A token file reader for training loops and Spark tasks. On a mounted file system, data is read on demand."""

    def __init__(self, path: str):
        with files.open_file(path) as stream:
            content = stream.read_buffer()
        if content.size % 8 or content[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} is no token file")
        words = np.frombuffer(content, WORD)
        n_documents = int(words[1])
        self.doc_ids = words[2 : 2 + n_documents].view("<i8")
        self.offsets = words[2 + n_documents : 3 + 2 * n_documents].view("<i8")
        self.tokens = AddressableCodes.from_words(words[3 + 2 * n_documents :])

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this file."""
        return self.tokens.slice(int(self.offsets[index]), int(self.offsets[index + 1]))

    @staticmethod
    def content(
        doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> list[bytes]:
        header = np.concatenate(
            [[len(doc_ids)], doc_ids, lengths_to_offsets(lengths)]
        ).astype("<i8")
        return [
            MAGIC,
            header.tobytes(),
            *(part.tobytes() for part in AddressableCodes.encode(token_ids).to_words()),
        ]


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 1 << 22,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) into a new folder, in ascending id order, and return the manifest.

    Texts of any length are encoded in full and never span files, so a file may exceed `tokens_per_file`.
    A null or empty text is encoded as just the end-of-document token. Rows with duplicate ids are all written, ordered
    by text hash, because a data mix may repeat documents. Null ids are dropped and extra columns are ignored.
    Empty input produces no files.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    sorted_texts = sorted_texts.withColumn("text", F.make_valid_utf8("text"))
    folder = qualify_path(documents.sparkSession, folder)
    write_partition = partial(
        _write_partition,
        folder=folder,
        vocabulary=vocabulary,
        tokens_per_file=tokens_per_file,
    )
    manifest = map_batches(
        sorted_texts,
        write_partition,
        "file string, bytes long, n_documents long, n_tokens long",
    )
    files.commit_manifest(manifest, folder)
    return list_token_files(documents.sparkSession, folder)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `path`, `bytes`, `n_documents` and `n_tokens`, with its global token offset as `start`."""
    manifest = with_running_totals(
        files.read_manifest(spark, qualify_path(spark, folder)),
        {"end": F.col("n_tokens")},
        ["file"],
    )
    return manifest.withColumn("start", F.col("end") - F.col("n_tokens")).drop("end")


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Decode the files in `manifest` into `doc_id`, `start`, `n_tokens`, `ids_crc32` and, if `with_ids`, `ids`.

    `start` is the document's global token offset. The checksum covers the token ids as little-endian 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    repartitioned = files.repartition_by_size(manifest.select("path", "bytes", "start"))
    return map_batches(repartitioned, partial(_read_files, with_ids=with_ids), schema)


def lookup_tokens(
    manifest: DataFrame, positions: DataFrame, positions_per_bucket: int = 1 << 22
) -> DataFrame:
    """Look up the `token` at each corpus `position` by random access. Null and out-of-range positions are dropped."""
    start = F.col("start")
    end = F.col("start") + F.col("n_tokens")
    position = F.col("position")
    bucket_range = F.sequence(
        F.floor(start / positions_per_bucket), F.floor((end - 1) / positions_per_bucket)
    )
    file_buckets = materialize_lookup(
        manifest.select(
            "path", "start", "n_tokens", F.explode(bucket_range).alias("bucket")
        ),
        "file-buckets",
    )
    bucketed_positions = positions.select(
        position.cast("long"), F.floor(position / positions_per_bucket).alias("bucket")
    )
    file_positions = bucketed_positions.join(file_buckets, "bucket").filter(
        (position >= start) & (position < end)
    )
    file_positions = file_positions.select(
        "position", "path", (position - start).alias("place")
    ).sortWithinPartitions("position")
    return map_batches(
        file_positions, _read_token_positions, "position long, token long"
    )


def _write_partition(
    batches: Batches, folder: str, vocabulary: Vocabulary, tokens_per_file: int
) -> Batches:
    for file_index, (doc_ids, token_ids, lengths) in enumerate(
        _tokenize_into_file_chunks(batches, vocabulary, tokens_per_file)
    ):
        stem = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}"
        name, size = files.write_file(
            folder, stem, ".dac", TokenFile.content(doc_ids, token_ids, lengths)
        )
        yield pa.record_batch(
            {
                "file": [name],
                "bytes": [size],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(token_ids)],
            }
        )


def _tokenize_into_file_chunks(
    batches: Batches, vocabulary: Vocabulary, tokens_per_file: int
) -> Iterator[list[np.ndarray]]:
    buffer, buffered_tokens = [], 0
    for batch in slice_batches(batches, "text", min(SLICE_BYTES, tokens_per_file)):
        token_ids, lengths = vocabulary.encode(batch["text"])
        buffer.append((batch["doc_id"].to_numpy().copy(), token_ids, lengths))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= tokens_per_file:
            chunk, buffer, buffered_tokens = (
                [np.concatenate(parts) for parts in zip(*buffer)],
                [],
                0,
            )
            yield chunk
    if buffer:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def _read_files(batches: Batches, with_ids: bool) -> Batches:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        file = TokenFile(entry["path"])
        token_ids = file.tokens.slice(0, len(file.tokens)).astype("<u4", copy=False)
        columns = {
            "doc_id": file.doc_ids,
            "start": file.offsets[:-1] + entry["start"],
            "n_tokens": np.diff(file.offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:stop])
                for start, stop in pairwise(file.offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                file.offsets.astype(np.int32), token_ids.view("<i4")
            )
        yield pa.record_batch(columns)


def _read_token_positions(batches: Batches) -> Batches:
    current_path = file = None
    for batch in batches:
        for path in pc.unique(batch["path"]).to_pylist():
            if path != current_path:
                current_path, file = path, TokenFile(path)
            file_rows = batch.filter(pc.equal(batch["path"], path))
            tokens = file.tokens.take(file_rows["place"].to_numpy()).astype(np.int64)
            yield pa.record_batch({"position": file_rows["position"], "token": tokens})
