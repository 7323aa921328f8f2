"""Batch tokenisation that encodes each distinct word only once where the tokenizer allows it."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.text import iter_slices

MAX_KNOWN_WORDS = 1_000_000

_WORDS_PER_CALL = 32
# Bytes that cannot start a whitespace character in UTF-8.
_STARTS_VISIBLE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


class CachingEncoder:
    """Produces the same token ids as running the tokenizer on each full text, without adding special tokens.

    Token ids are cached for the first `MAX_KNOWN_WORDS` distinct words seen.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return one row of token ids per text. Null texts produce empty rows."""
        texts = texts.fill_null("")
        if not self._splits_before_spaces():
            return self._encode_each(texts)
        words, n_words = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        by_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return Ragged(
            np.asarray(by_word.values),
            np.diff(np.asarray(by_word.offsets)[np.cumsum(n_words)], prepend=0),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct `words`, encoding any cache misses.

        The lookup builds its hash table from `words` because the cache is much larger.
        """
        match_indices = pc.index_in(self._known_words, words)
        rows = np.full(len(words), -1)
        rows[np.asarray(match_indices.drop_null())] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_cache_miss = rows < 0
        uncached_words = words.filter(is_cache_miss)
        rows[is_cache_miss] = len(self._known_words) + np.arange(len(uncached_words))
        token_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(uncached_words)]
        )
        if len(self._known_words) < MAX_KNOWN_WORDS:
            self._known_words = pa.concat_arrays([self._known_words, uncached_words])[
                :MAX_KNOWN_WORDS
            ]
            self._known_ids = token_ids[:MAX_KNOWN_WORDS]
        return token_ids.take(rows)

    def _splits_before_spaces(self) -> bool:
        """Check for a plain byte-level tokenizer, where a space before a word always starts a new token."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and " " not in token.content
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Only words that start at a split point can safely be concatenated into one tokenizer input. The rest,
        such as the first word of most texts, are encoded individually.
        """
        word_bytes = Ragged.from_binary(words, np.uint8)
        data = np.pad(word_bytes.values, (0, 2))
        starts = word_bytes.starts
        can_join = (
            (word_bytes.sizes > 1)
            & (data[starts] == ord(" "))
            & _STARTS_VISIBLE[data[starts + 1]]
        )
        ids = Ragged.stacked(
            [
                self._encode_joined(words.filter(can_join)),
                self._encode_each(words.filter(~can_join)),
            ]
        )
        return ids.to_lists().take(
            np.where(
                can_join, np.cumsum(can_join), can_join.sum() + np.cumsum(~can_join)
            )
            - 1
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        parts = []
        for rows in iter_slices(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                itertools.chain.from_iterable(encoding.ids for encoding in encodings),
                np.uint32,
            )
            parts.append(Ragged(ids, np.fromiter(map(len, encodings), np.int64)))
        return Ragged.stacked(parts)

    def _encode_joined(self, words: pa.Array) -> Ragged:
        """Encode space-prefixed words in concatenated batches, then map token ids back to words by byte offset."""
        word_bytes = Ragged.from_binary(words, np.uint8)
        batch_sizes = np.diff(
            word_bytes.starts[::_WORDS_PER_CALL], append=len(word_bytes.values)
        )
        ids = self._encode_each(
            Ragged(word_bytes.values, batch_sizes).to_binary().view(pa.string())
        ).values
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(word_bytes.sizes), side="right"
        )
        return Ragged(ids, np.diff(ends, prepend=0))


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is followed by a visible character.

    Return the pieces and the number of pieces per text, which is always at least one.
    """
    offsets, counts = [], []
    text_bytes = Ragged.from_binary(texts, np.uint8)
    starts = text_bytes.starts
    for rows in iter_slices(texts):
        chunk = Ragged.from_binary(texts[rows], np.uint8)
        is_space = chunk.values == ord(" ")
        is_space[np.cumsum(chunk.sizes)[chunk.sizes > 0] - 1] = False
        spaces = np.flatnonzero(is_space)
        split_points = spaces[_STARTS_VISIBLE[chunk.values[spaces + 1]]]
        first_split_indices = np.searchsorted(split_points, chunk.starts)
        offsets.append(
            (
                np.insert(split_points, first_split_indices, chunk.starts)
                + starts[rows][:1]
            ).astype(np.int32)
        )
        counts.append(np.diff(first_split_indices, append=len(split_points)) + 1)
    bounds = np.concatenate([*offsets, np.array([len(text_bytes.values)], np.int32)])
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(text_bytes.values)]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers), np.concatenate(
        counts
    )
