"""A compressed quadtree over a grid of terms and documents whose cells know their greatest impact.

Rows are terms, columns are documents and a point's value is what the term adds
to the document's score. Every cell halves into four children, of which only
those with points exist; four bits say which, and their number gives each
child's place. Searching for several terms means going down their rows together
over ranges of columns, the most promising range first.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

_CHILDREN_BEFORE = np.array([[bin(mask & ((1 << slot) - 1)).count("1") for slot in range(4)] for mask in range(16)], np.int32)
FIRST_GROUP, GROUP = 64, 4096


def _interleaved(row: np.ndarray, column: np.ndarray, depth: int) -> np.ndarray:
    """Cell numbers in which each pair of bits picks one of four children, from the whole grid inwards."""
    code = np.zeros(len(row), np.int64)
    for bit in range(depth - 1, -1, -1):
        code = code << 2 | (row >> bit & 1) << 1 | (column >> bit & 1)
    return code


class ImpactGrid:
    """The tree of one block of documents: ``values[i]`` stands at row ``rows[i]`` and column ``columns[i]``."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> None:
        row_bits, column_bits = max(height - 1, 0).bit_length(), max(width - 1, 0).bit_length()
        self.depth = max(row_bits, column_bits)
        # Rows are spread over the square, so cells soon hold few terms and their greatest impact says much.
        self.spread = self.depth - row_bits
        codes = _interleaved(rows.astype(np.int64) << self.spread, columns.astype(np.int64), self.depth)
        order = np.argsort(codes)
        codes, best = codes[order], values[order].astype(np.int32)
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int32), best)]
        for _ in range(self.depth):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            masks = np.bitwise_or.reduceat(np.left_shift(1, codes & 3).astype(np.uint8), first)
            best = np.maximum.reduceat(best, first)
            codes = codes[first] >> 2
            levels.append((masks, first.astype(np.int32), best))
        # One numbering for all levels, from the whole grid (1) down; 0 is the empty cell.
        levels.reverse()
        starts = np.cumsum([1, *(len(level[0]) for level in levels)])
        self.masks = np.concatenate([np.zeros(1, np.uint8), *(masks for masks, _, _ in levels)])
        self.first = np.concatenate([np.zeros(1, np.int32), *(first + np.int32(start) for (_, first, _), start in zip(levels, starts[1:]))])
        self.best = np.concatenate([np.zeros(1, np.int64), *(best.astype(np.int64) for _, _, best in levels)])

    def _children(self, cells: np.ndarray, slots: np.ndarray) -> np.ndarray:
        masks = self.masks[cells]
        return np.where(masks >> slots & 1, self.first[cells] + _CHILDREN_BEFORE[masks, slots], 0)

    def search(self, rows: np.ndarray, weights: np.ndarray, top: Top) -> None:
        """Offer ``top`` every column that can be among its best by the weighted sum of ``rows``.

        A range's bound is the weighted sum of its cells' greatest impacts. No
        column is left out unless a bound shows it to be worse than those found.
        """
        spread = rows.astype(np.int64) << self.spread
        bound = int(self.best[1] * weights.sum())
        order = count()
        heap = [(-bound, next(order), 0, np.zeros(1, np.int64), np.ones((1, len(rows)), np.int32), np.array([bound]))]
        while heap and -heap[0][0] >= top.least:
            _, _, depth, columns, cells, bounds = heapq.heappop(heap)
            if depth == self.depth:
                top.offer(columns, bounds)
                continue
            good = bounds >= top.least
            columns, cells = columns[good], cells[good]
            slots = ((spread >> (self.depth - 1 - depth) & 1) << 1).astype(np.uint8)
            cells = np.concatenate([self._children(cells, slots), self._children(cells, slots | 1)])
            columns = np.concatenate([2 * columns, 2 * columns + 1])
            bounds = self.best[cells] @ weights
            ranked = np.flatnonzero(bounds >= top.least)
            ranked = ranked[np.argsort(-bounds[ranked], kind="stable")]
            start, size = 0, FIRST_GROUP
            while start < len(ranked):
                part = ranked[start:start + size]
                heapq.heappush(heap, (-int(bounds[part[0]]), next(order), depth + 1, columns[part], cells[part], bounds[part]))
                start, size = start + size, GROUP


class Top:
    """The best ``keep`` documents found so far; of equal scores those with the smallest ids."""

    def __init__(self, keep: int) -> None:
        self.keep = keep
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # smallest score that could still enter
        self.names = np.zeros(0, np.int64)

    def offer(self, columns: np.ndarray, scores: np.ndarray) -> None:
        """Take in columns of the present block, whose ids are in ``names``."""
        ids = np.concatenate([self.ids, self.names[columns]])
        scores = np.concatenate([self.scores, scores])
        best = np.lexsort((ids, -scores))[:self.keep]
        self.ids, self.scores = ids[best], scores[best]
        if len(best) == self.keep:
            self.least = max(1, int(self.scores[-1]))
