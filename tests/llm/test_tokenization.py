"""Word-level encoding must produce the same token IDs as encoding the full text. All test data is synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallyhouse.llm.plans import EOS_TOKEN_ID, TOKENIZER_FILE
from tallyhouse.llm.tokenization import Vocabulary

FRAGMENTS = [
    *"the THE tion ing Über straße ÿ Þ × é e\N{COMBINING ACUTE ACCENT} İ Σ 中 😀 7 's 'LL <|endoftext|>".split(),
    *".,;:!?-    \n\t\N{NO-BREAK SPACE}",
]
TOKENIZER_VARIANTS = {
    "as published": lambda tokenizer: None,
    "keeping case": lambda tokenizer: setattr(
        tokenizer, "normalizer", normalizers.NFC()
    ),
    "keeping marks": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
    ),
    "with an added token": lambda tokenizer: tokenizer.add_tokens(["tioning"]),
}


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_word_level_encoding_matches_full_text_encoding(tmp_path, variant):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    TOKENIZER_VARIANTS[variant](tokenizer)
    path = str(tmp_path / "tokenizer.json")
    rng = random.Random(1)
    tokenizer.save(path)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]

    ids, lengths = Vocabulary.from_file(path, EOS_TOKEN_ID, by_word=True).encode(
        pa.array(texts)
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    assert lengths.tolist() == [len(document) for document in expected]
    assert ids.tolist() == [token for document in expected for token in document]
