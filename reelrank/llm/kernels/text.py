"""Vectorised 64-bit hashing of the words, lines and shingles in a batch of texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import concat_ranges
from reelrank.llm.kernels.ragged import Ragged

# Small enough for a slice's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

WHITE_SPACE = b" \t\n\v\f\r"

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_IS_NON_WHITESPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield one or more row slices with roughly `max_bytes` of text each. Individual texts are never split."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64) + 1
    split_points = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    bounds = [0, *split_points.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *columns: pa.Array
) -> pa.Array:
    """Apply `func` to each slice of `texts` and any extra `columns`, then concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[rows], *(column[rows] for column in columns))
            for rows in iter_slices(texts)
        ]
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges, stored as start offsets grouped by text and a flat array of lengths."""

    starts: Ragged
    lengths: np.ndarray


class Texts:
    """A batch of newline-terminated texts in one contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.bytes = Ragged.from_binary(terminated, np.uint8)
        self.raw = self.bytes.values.tobytes()
        # Overlapping view that reads the eight bytes at each offset as a uint64.
        self.lanes = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(_LANE_BYTES), strides=1
        )

    def __len__(self) -> int:
        return len(self.bytes)

    def count(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes in each text that match any of `target_bytes`."""
        lookup_table = bytearray(256)
        for byte in target_bytes:
            lookup_table[byte] = True
        return self.bytes.sums(self._flags(lookup_table)) - (b"\n" in target_bytes)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self._runs(self._flags(_IS_NON_WHITESPACE))

    def terms(self) -> Spans:
        """Return the spans of alphanumeric runs.

        Non-ASCII characters count as letters, except for Latin-1 symbols and general punctuation.
        """
        in_term = self._flags(_IS_ALPHANUMERIC).copy()
        data = self.bytes.values
        symbols = np.flatnonzero(data[:-1] == 0xC2)
        punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        in_term[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = False
        return self._runs(in_term)

    def lines(self) -> Spans:
        """Return the spans of non-empty lines."""
        return self._runs(self.bytes.values != ord("\n"))

    def hashes(self, spans: Spans) -> Ragged:
        """Return a hash of each span's bytes, grouped by text."""
        starts = spans.starts.values
        lengths = spans.lengths
        hashes = self.short_hashes(starts, lengths)
        long_spans = np.flatnonzero(lengths > _LANE_BYTES)
        n_extra = (lengths[long_spans] - 1) // _LANE_BYTES
        offsets = _LANE_BYTES * concat_ranges(1, n_extra)
        extra_hashes = self.short_hashes(
            np.repeat(starts[long_spans], n_extra) + offsets,
            np.repeat(lengths[long_spans], n_extra) - offsets,
        )
        hashes[long_spans] += Ragged(extra_hashes, n_extra).sums(extra_hashes)
        return Ragged(hashes, spans.starts.sizes)

    def short_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span's length together with its first eight bytes."""
        prefixes = self.lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        return mix64(prefixes + lengths.astype(np.uint64) * _GOLDEN_RATIO)

    def byte_grams(self, width: int) -> Ragged:
        """Hash each text's byte n-grams of size `width` (at most eight). Only the high bits are well mixed."""
        counts = np.maximum(self.bytes.sizes - width, 0)
        return Ragged(
            ((self.lanes & _LANE_MASKS[width]) * _GOLDEN_RATIO)[self.leading(counts)],
            counts,
        )

    def leading(self, counts: np.ndarray) -> np.ndarray:
        """Return a mask over the buffer that selects the first `counts` bytes of each text."""
        run_lengths = np.column_stack([counts, self.bytes.sizes - counts]).ravel()
        return np.repeat(np.tile([True, False], len(self)), run_lengths)

    def _flags(self, lookup_table: bytes | bytearray) -> np.ndarray:
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def _runs(self, mask: np.ndarray) -> Spans:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        counts = np.diff(
            np.searchsorted(starts, np.cumsum(self.bytes.sizes)), prepend=0
        )
        return Spans(Ragged(starts, counts), ends - starts)


def hash_ngrams(word_hashes: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Hash every word n-gram of size `width`. With `keep_short`, a shorter non-empty row produces one hash."""
    counts = np.maximum(
        word_hashes.sizes - width + 1, keep_short & (word_hashes.sizes > 0)
    )
    padded = word_hashes.padded(width - 1)
    n_windows = max(len(padded.values) - width + 1, 0)
    hashes = padded.values[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes += padded.values[offset : offset + n_windows]
    return Ragged(mix64(hashes[concat_ranges(padded.starts, counts)]), counts)


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's word shingles in order, after ASCII lowercasing.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    lowercased = Texts(pc.ascii_lower(texts))
    return hash_ngrams(lowercased.hashes(lowercased.words()), width, keep_short=True)
