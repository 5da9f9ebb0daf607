"""Batch text tokenization using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import re
import string
import threading
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import EncodedWords, release_memory

MAX_REMEMBERED_BYTES = 32 << 20
IDLE_TIMEOUT_SECONDS = 3
_SPACING_PROBE = " It's 12 o'clock,\tCafé  au\n\nlait - isn't it? "
# A plain word consists of ASCII and Latin-1 letters, optionally followed by one of these punctuation marks.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_PLAIN_LETTERS}]++)([{_PLAIN_MARKS}]?)")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token ID. Tasks receive the definition and need no file access."""

    definition: bytes
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Vocabulary:
        """Load a vocabulary from a tokenizer file.

        Set `by_word` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word
        is then encoded only once, which produces the same token IDs several times faster.
        """
        vocabulary = cls(zlib.compress(Path(path).read_bytes()), end_id, by_word)
        if by_word:
            encoder = _CachingEncoder(vocabulary.definition, end_id)
            probe = pa.array([_SPACING_PROBE])
            if encoder.word_by_word(probe) != encoder.whole(probe):
                raise ValueError(
                    f"White space matters to the tokenizer in {path}, so it cannot encode word by word"
                )
        return vocabulary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text, both including `end_id`.

        Null texts are treated as empty.
        """
        texts = texts.fill_null("")
        with _WorkerEncoderCache.use(self) as encoder:
            token_ids = (
                encoder.word_by_word(texts) if self.by_word else encoder.whole(texts)
            )
        offsets = token_ids.offsets.to_numpy()
        return (
            np.insert(token_ids.values.to_numpy(), offsets[1:], self.end_id),
            np.diff(offsets) + 1,
        )


class _CachingEncoder:
    """A tokenizer that caches the token IDs of the first words it sees, which in practice include the frequent ones.

    Normalization and pre-tokenization dominate the cost of a cache miss. If probing shows that these steps only map
    a plain word character by character and split off its punctuation, a fast path sends such words directly to the
    tokenizer's model.
    """

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = Tokenizer.from_buffer(zlib.decompress(definition))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._ids_type = pa.large_list(
            pa.uint16() if max_token_id < 2**16 else pa.uint32()
        )
        self._known_words, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], self._ids_type
        )
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._respelled(letter) for letter in _PLAIN_LETTERS
        }
        self._mark_ids = {mark: self._encode(mark) for mark in ("", *_PLAIN_MARKS)}
        self._has_shortcut = self._shortcut_agrees()

    def whole(self, texts: pa.Array) -> pa.Array:
        return self._each(texts, self._encode)

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        ids_per_word = self._ids_of(words.distinct.cast(pa.large_string())).take(
            words.codes
        )
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        hit_positions = pc.index_in(self._known_words, distinct_words)
        cached_ids = self._known_ids.filter(hit_positions.is_valid())
        indices = np.full(len(distinct_words), -1)
        indices[hit_positions.drop_null().to_numpy()] = np.arange(len(cached_ids))

        new_words = distinct_words.filter(indices < 0)
        new_ids = self._each(
            new_words, self._encode_by_shortcut if self._has_shortcut else self._encode
        )
        indices[indices < 0] = np.arange(len(new_words)) + len(cached_ids)
        if self._known_words.nbytes + self._known_ids.nbytes < MAX_REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _each(self, texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
        """Encode texts sequentially. A Spark task has one core, but batch encoding would start a thread per core."""
        return pa.array(
            map(encode, texts.to_numpy(zero_copy_only=False)),
            self._ids_type,
            size=len(texts),
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_shortcut(self, word: str) -> list[int]:
        if match := _PLAIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._mark_ids[match[2]]
        return self._encode(word)

    def _respelled(self, letter: str) -> str:
        """Return the letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )

    def _shortcut_agrees(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= set(_PLAIN_LETTERS + _PLAIN_MARKS)
            for token in added_tokens
        ):
            return False
        probes = (
            letters + mark
            for letters in (_PLAIN_LETTERS, *_PLAIN_LETTERS)
            for mark in self._mark_ids
        )
        return all(
            self._encode_by_shortcut(word) == self._encode(word) for word in probes
        )


class _WorkerEncoderCache:
    """Per-worker encoder cache. The encoder is reused across tasks and evicted when idle to free memory for later stages."""

    _encoders: dict[Vocabulary, _CachingEncoder] = {}
    _expiry: threading.Timer | None = None

    @classmethod
    @contextmanager
    def use(cls, vocabulary: Vocabulary) -> Iterator[_CachingEncoder]:
        if cls._expiry:
            cls._expiry.cancel()
        encoder = cls._encoders.get(vocabulary) or _CachingEncoder(
            vocabulary.definition, vocabulary.end_id
        )
        cls._encoders = {vocabulary: encoder}
        yield encoder
        cls._expiry = threading.Timer(IDLE_TIMEOUT_SECONDS, cls._drop)
        cls._expiry.daemon = True
        cls._expiry.start()

    @classmethod
    def _drop(cls) -> None:
        cls._encoders = {}
        release_memory()
