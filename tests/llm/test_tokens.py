"""Test that the encoder's word cache does not affect token IDs."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm.kernels import tokens
from reelrank.llm.packing import TOKENIZER_FILE

BATCHES = [
    ["one two three two", None, ""],
    ["three  four\n\nfünf 六", " one two"],
    ["one two three two"],
    [None],
    ["six five four three two one "],
]


@pytest.mark.parametrize("max_known_words", [0, 3, 7, 1000])
def test_token_ids_match_tokenizer_for_any_cache_size(monkeypatch, max_known_words):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", max_known_words)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    for texts in BATCHES:
        encoded = encoder.encode(pa.array(texts, pa.string()))

        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(encoded.values, encoded.starts[1:])
        ] == expected
