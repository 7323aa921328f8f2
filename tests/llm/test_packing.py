"""Tests that sequence packing round-trips losslessly and follows the sum-of-squares placement rule."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import packing
from reelrank.llm.kernels.sum_of_squares import SumOfSquaresPacker, Piece
from reelrank.llm.kernels.tokens import CachingEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [*"  \n\t\xa0\u2003\x85\x1c'é日7!", "  ", "the", "'s", "<|endoftext|>"]


def tokenizer_path(name=packing.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )


def test_placement_minimises_sum_of_squares():
    packer = SumOfSquaresPacker(20)
    rng = random.Random(0)
    for size in rng.choices(range(1, 21), k=500):

        def compute_placement_cost(level):
            counts = packer.levels.copy()
            counts[level] -= 1
            counts[level + size] += 1
            return (counts[1:20] ** 2).sum()

        min_cost = min(
            compute_placement_cost(level)
            for level in range(21 - size)
            if level == 0 or packer.levels[level]
        )
        list(packer.add(Piece(0, size, 0, np.zeros(size))))
        assert (packer.levels**2).sum() == min_cost


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_sequences_contain_every_token_exactly_once(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 60_000),
        *(prose(seed, seed % 97) for seed in range(400)),
    ]
    pieces = packing.pack(
        with_conflicting_columns(create_documents_df(spark, texts)),
        tokenizer_path(name),
        length=128,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces, 128, padding_id=70_000).collect()
    }

    tokens_by_doc = defaultdict(list)
    offsets_by_sequence = defaultdict(list)
    for piece in packing.with_checksums(pieces).orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert (
            zlib.crc32(ids) == piece.ids_crc32
            and piece.start == len(tokens_by_doc[piece.doc_id]) < piece.doc_tokens
        )
        tokens_by_doc[piece.doc_id] += ids.tolist()
        offsets_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }
    for sequence_id, row in sequences.items():
        assert sorted(offsets_by_sequence[sequence_id]) == list(range(row.n_tokens))
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [70_000] * (
            128 - row.n_tokens
        )
    assert (
        sum(128 - row.n_tokens > packing.MAX_PADDING for row in sequences.values()) <= 3
    )


def test_unlimited_padding_splits_only_long_documents(spark):
    docs = create_documents_df(
        spark, [prose(seed, seed % 60) for seed in range(600)], 1
    )
    pieces = packing.pack(docs, length=64, max_padding=64).collect()
    assert all(piece.start % 64 == 0 for piece in pieces)
    assert sum(piece.length for piece in pieces) > 0.95 * 64 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_partial_sequences_are_flushed_at_open_token_limit(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN_TOKENS", 100)
    pieces = packing.pack(
        create_documents_df(spark, ["a b c d e f"] * 200, 1), length=10, max_padding=0
    ).collect()
    assert sum(piece.length for piece in pieces) == 7 * 200
    assert max(piece.doc_id for piece in pieces if piece.sequence_id == 0) <= 10


def test_packs_duplicate_rows_and_null_ids_as_separate_documents(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(None, None), (1, "a"), (1, "a")]
    )
    assert collect_sorted_rows(packing.pack(docs).select("doc_id", "length")) == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
