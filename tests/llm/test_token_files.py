from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokenization
from tallyhouse.llm.addressable_codes import AddressableCodes
from tallyhouse.llm.token_files import (
    TokenFile,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from tallyhouse.llm.tokenization import Vocabulary
from tests.llm.corpus import documents, frame, generate_words, with_conflicting_columns

WORD_LEVEL_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
)
BYTE_LEVEL_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(WORD_LEVEL_TOKENIZER_PATH, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(WORD_LEVEL_TOKENIZER_PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@given(
    st.integers(0, 3000),
    st.integers(0, 32),
    st.sampled_from([None, [32], [1, 7, 24], [8] * 4]),
    st.randoms(),
)
@settings(deadline=None)
def test_codes_support_random_access_and_slicing_after_round_trip(
    count, bits, widths, rng
):
    np_rng = np.random.default_rng(count)
    values = np_rng.integers(0, 2**bits, count) >> np_rng.integers(0, bits + 1, count)
    codes = AddressableCodes.from_words(
        np.concatenate(AddressableCodes.encode(values, widths).to_words())
    )
    positions = np_rng.permutation(count)
    assert np.array_equal(codes.take(positions), values[positions])
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert np.array_equal(codes.slice(start, stop), values[start:stop])


def test_automatic_widths_compress_better_than_fixed_and_invalid_arguments_raise():
    values = np.random.default_rng(1).zipf(1.3, 200_000) % 50_000

    def encoded_size(widths):
        return sum(
            part.nbytes for part in AddressableCodes.encode(values, widths).to_words()
        )

    assert encoded_size(None) < min(
        encoded_size([16]), encoded_size([8, 8]), encoded_size([4] * 4)
    )
    with pytest.raises(ValueError, match="do not cover"):
        encoded_size([4, 4])
    with pytest.raises(IndexError):
        AddressableCodes.encode(values).take([-1])


@given(
    st.lists(st.none() | st.text() | st.text("aΣİ's1.\u0301\xa0\x1c \t\n"), max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, plain_ids, texts):
    ids, lengths = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token for text in texts for token in plain_ids(text)]
    assert lengths.tolist() == [len(plain_ids(text)) for text in texts]


def test_full_word_cache_does_not_affect_encoding(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 0)
    for seed in range(2):
        text = " ".join(generate_words(random.Random(seed), 500))
        assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_sensitive_tokenizer_requires_whole_text_encoding():
    with pytest.raises(ValueError, match="White space matters"):
        Vocabulary.from_file(BYTE_LEVEL_TOKENIZER_PATH, 50256, by_word=True)
    ids, _ = Vocabulary.from_file(BYTE_LEVEL_TOKENIZER_PATH, 50256).encode(
        pa.array(["Two  lines\nhere"])
    )
    assert (
        Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH).decode(ids.tolist())
        == "Two  lines\nhere"
    )


def test_corpus_round_trips_in_id_order_and_supports_token_lookup(
    spark, vocabulary, plain_ids, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> 😀", " ".join(generate_words(rng, 100_000))]
    texts += (" ".join(generate_words(rng, rng.randint(1, 80))) for _ in range(200))
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows.append(rows[-1])
    docs_df = with_conflicting_columns(documents(session, [*rows, (None, "no id")]))
    manifest_df = write_token_files(
        docs_df, str(tmp_path / "tokens"), vocabulary, tokens_per_file=1000
    )

    expected, token_stream = [], []
    for doc_id, text in sorted(rows):
        ids = plain_ids(text)
        expected.append(
            (doc_id, len(token_stream), len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        token_stream += ids
    assert sorted(read_token_files(manifest_df).collect()) == expected

    positions = [0, len(token_stream) - 1, *rng.sample(range(len(token_stream)), 500)]
    positions_df = frame(
        session,
        "position long",
        [(position,) for position in [*positions, None, -1, len(token_stream)]],
    )
    assert sorted(lookup_tokens(manifest_df, positions_df, 3000).collect()) == sorted(
        (i, token_stream[i]) for i in positions
    )
    first_file = TokenFile(manifest_df.filter("start = 0").first().path)
    assert (first_file.doc_ids[0], first_file.document(0).tolist()) == (
        expected[0][0],
        expected[0][-1],
    )
