"""Sum-of-squares online bin packing (Csirik et al., 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous chunk of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Packs documents into windows of `capacity` tokens, yielding each window as soon as it is full.

    `levels[h]` counts the open windows that hold h tokens. Each piece is placed to minimise the sum of squares
    of these counts. This keeps windows open at many different fill levels, so most later pieces find an
    exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.n_open = 0
        self._open: dict[int, list[Window]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[Window]:
        """Pack a document and yield any full windows. Oversized documents split into full windows and a remainder."""
        while len(document.ids) > self.capacity:
            full_piece, document = document.split(self.capacity)
            yield [full_piece]
        level = self.best_level(len(document.ids))
        window = self._take(level) if level else []
        # Copy the ids so that the source batch can be freed.
        window.append(document._replace(ids=document.ids.copy()))
        yield from self._put(window, level + len(document.ids))

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece of `size` tokens, the highest on ties. Level 0 opens a new window."""
        source_counts = self.levels[: self.capacity - size + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 1 + 2 * self.levels[size:]
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))
        )

    def close(self, max_padding: int) -> Iterator[Window]:
        """Flush all open windows. Any with over `max_padding` free slots take tokens from the least full windows."""
        pending = deque()
        for level in np.repeat(np.arange(self.capacity + 1), self.levels).tolist():
            pending.append(self._take(level))
        while pending:
            window = pending.pop()
            free_slots = self.capacity - sum(len(piece.ids) for piece in window)
            while free_slots > max_padding and pending:
                moved_piece, remainder = pending[0].pop().split(free_slots)
                window.append(moved_piece)
                free_slots -= len(moved_piece.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.n_open -= 1
        return self._open[level].pop()

    def _put(self, window: Window, level: int) -> Iterator[Window]:
        if level == self.capacity:
            yield window
        else:
            self.levels[level] += 1
            self.n_open += 1
            self._open[level].append(window)
