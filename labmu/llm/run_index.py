"""A run-length index of short rows, and matching statistics streamed through it.

The Burrows-Wheeler transform lists the code before every suffix, in order of the
suffixes.  In repetitive text it has few runs of equal codes, and only these are
kept: where a run starts, where the transform leads from there, and the places in
the text of its first and last suffix.

Queries are read from their last code to the first.  Each keeps a suffix that matches
longest so far.  If the next code precedes it, the match grows.  If not, the
longest match is next to the closest run of that code on either side, and the text
at the sampled run ends says which of the two it is, and how long.
"""

from __future__ import annotations

import numpy as np

_CODE_BITS = 9
_PACKED = 7               # codes that fit into one 64-bit key
_END = np.uint16(0)       # also marks places of a row that aren't used
_HALF = np.uint64(32)


def _suffix_order(text: np.ndarray, left: np.ndarray, longest: int) -> np.ndarray:
    """Places of the suffixes in order; each ends with its row, equal ones go by place."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.zeros(_PACKED, text.dtype)]).astype(np.uint64)
    for k in range(_PACKED):
        key = key << np.uint64(_CODE_BITS) | np.where(left > k, padded[k:k + n], np.uint64(0))
    rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
    depth = _PACKED
    while depth < longest:
        beyond = np.where(left > depth, np.concatenate([rank, np.zeros(depth, np.uint64)])[depth:], np.uint64(0))
        rank = np.unique(rank << _HALF | beyond, return_inverse=True)[1].astype(np.uint64)
        depth *= 2
    return np.argsort(rank << _HALF | np.arange(n, dtype=np.uint64))


class RunIndex:
    """Index of the rows of a table of codes from 1 to 511; 0 pads rows on either side."""

    def __init__(self, rows: np.ndarray):
        width = rows.shape[1]
        rows = np.column_stack([rows, np.zeros(len(rows), rows.dtype)])
        used = rows != _END
        used[:, -1] = True
        text = rows[used]
        ends = np.flatnonzero(text == _END)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))
        order = _suffix_order(text, left, width + 1)
        place = np.empty(len(text), np.int64)
        place[order] = np.arange(len(text))
        codes = text[order - 1]
        self.starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        last = np.append(self.starts[1:], len(text)) - 1
        self.codes = codes[self.starts]
        self.first_place, self.last_place = order[self.starts], order[last]
        self.leads_to, self.last_leads_to = place[self.first_place - 1], place[self.last_place - 1]
        by_code = self.codes.astype(np.int64) << 32 | self.starts
        self.of_code = np.argsort(by_code)
        self.by_code = by_code[self.of_code]
        self.text = np.concatenate([text, np.zeros(width, text.dtype)])

    def _common(self, places: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """How many codes the text at each place has in common with a query's start."""
        size = np.zeros(len(places), np.int64)
        going = np.arange(len(places))
        for k in range(queries.shape[1]):
            code = queries[going, k]
            going = going[(code != _END) & (self.text[places[going] + k] == code)]
            if not len(going):
                break
            size[going] += 1
        return size

    def longest_matches(self, queries: np.ndarray) -> np.ndarray:
        """Length of the longest match that starts at each place of each query."""
        sizes = np.zeros(queries.shape, np.uint8)
        at, size = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        for column in reversed(range(queries.shape[1])):
            rows = used = np.flatnonzero(queries[:, column] != _END)
            code, where = queries[rows, column], at[rows]
            run = np.searchsorted(self.starts, where, "right") - 1
            grows = self.codes[run] == code
            at[rows] = self.leads_to[run] + where - self.starts[run]
            size[rows] += 1
            rows, code, where = rows[~grows], code[~grows].astype(np.int64), where[~grows]
            if len(rows):
                below = np.searchsorted(self.by_code, code << 32 | where)
                above, below = np.maximum(below - 1, 0), np.minimum(below, len(self.by_code) - 1)
                best, to = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
                for side, places, leads in ((above, self.last_place, self.last_leads_to),
                                            (below, self.first_place, self.leads_to)):
                    there = np.flatnonzero(self.by_code[side] >> 32 == code)
                    chosen = self.of_code[side[there]]
                    common = self._common(places[chosen], queries[rows[there], column + 1:])
                    better = common > best[there]
                    best[there[better]], to[there[better]] = common[better], leads[chosen[better]]
                at[rows], size[rows] = to, best + 1
            sizes[used, column] = size[used]
        return sizes
