"""Content-defined segmentation that gives identical byte windows the same anchor, regardless of position.

A window's anchor is the substring that starts at its minimiser, so it depends only on the window's content. A segment
is a run of consecutive windows that share an anchor, and it spans all bytes of those windows.

Word windows are segmented the same way, using word hashes instead of bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from reelrank.kernels.arrays import concat_ranges, run_starts
from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.text import Texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


class Bytes:
    """Texts concatenated as byte `symbols`, each with a terminator. `lanes` fingerprints the content at each offset."""

    dtype = np.dtype("u1")

    def __init__(self, texts: pa.Array):
        encoded = Texts(texts)
        self.symbols = encoded.bytes
        self.raw = encoded.raw
        self.lanes = encoded.lanes


class Words:
    """Like `Bytes`, but each symbol is the 32-bit hash of a word. Whitespace between words is ignored."""

    dtype = np.dtype("<u4")

    def __init__(self, texts: pa.Array):
        encoded = Texts(texts)
        hashes = encoded.hashes(encoded.words()).padded(1)
        self.symbols = Ragged(hashes.values.astype(self.dtype), hashes.sizes)
        self.raw = self.symbols.values.tobytes()
        self.lanes = hashes.values * _HASH_MULTIPLIER + np.roll(hashes.values, -1)


Symbols = Bytes | Words


@dataclass(frozen=True)
class Segments:
    """The start offset, anchor offset and window count of each segment. Offsets are measured in symbols.

    An anchor starts at most `slack` symbols into each of its windows and is `slack` symbols shorter than a window.
    """

    starts: np.ndarray
    anchors: np.ndarray
    n_windows: np.ndarray

    @classmethod
    def by_minimisers(cls, texts: Symbols, window: int, slack: int) -> "Segments":
        """Group consecutive windows by minimiser. Every window of every text belongs to exactly one segment."""
        minimisers = (texts.lanes * _HASH_MULTIPLIER) & ~_POSITION_MASK
        minimisers |= np.arange(len(minimisers), dtype=np.uint64)
        span = 1
        while span <= slack:
            step = min(span, slack + 1 - span)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            span += step
        window_starts = concat_ranges(
            texts.symbols.starts, np.maximum(texts.symbols.sizes - window, 0)
        )
        anchors = (minimisers[window_starts] & _POSITION_MASK).view(np.int64)
        run_offsets = run_starts(anchors)
        return cls(
            window_starts[run_offsets],
            anchors[run_offsets],
            np.diff(run_offsets, append=len(window_starts)),
        )

    def refined(self, slack: int) -> "Segments":
        """Split segments by anchor offset within the window, extending each anchor to a substring its windows share."""
        stride = slack + 1
        last_starts = self.starts + self.n_windows - 1
        min_bucket = (self.anchors - last_starts) // stride
        max_bucket = (self.anchors - self.starts) // stride
        n_parts = max_bucket - min_bucket + 1
        anchors = np.repeat(self.anchors, n_parts) - stride * concat_ranges(
            min_bucket, n_parts
        )
        starts = np.maximum(anchors - slack, np.repeat(self.starts, n_parts))
        return Segments(
            starts,
            anchors,
            np.minimum(anchors, np.repeat(last_starts, n_parts)) - starts + 1,
        )

    def describe(
        self, texts: Symbols, window: int, slack: int
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return each segment's text index, plus columns for its anchor hash, content digest and position."""
        rows = np.searchsorted(texts.symbols.starts, self.starts, side="right") - 1
        sizes = self.n_windows + window - 1
        itemsize = texts.dtype.itemsize
        raw = texts.raw
        anchor_size = itemsize * (window - slack)
        anchors = [
            xxhash.xxh3_64_intdigest(raw[pos : pos + anchor_size])
            for pos in (itemsize * self.anchors).tolist()
        ]
        byte_spans = zip((itemsize * self.starts).tolist(), (itemsize * sizes).tolist())
        digests = [
            xxhash.xxh3_128_digest(raw[pos : pos + size]) for pos, size in byte_spans
        ]
        return rows, {
            "anchor": pa.array(np.array(anchors, np.uint64).view(np.int64)),
            "digest": pa.array(digests, pa.binary()),
            "start": pa.array(self.starts - texts.symbols.starts[rows], pa.int32()),
            "size": pa.array(sizes, pa.int32()),
            "lead": pa.array(self.anchors - self.starts, pa.int32()),
        }
