"""Text columns of Arrow batches as flat byte arrays, worked on with NumPy.

Words are runs of bytes of one class.  Every UTF-8 byte of a character outside
ASCII is 0x80 or more, so a class that treats all of those alike splits the
bytes exactly where a pattern over characters splits the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from labmu.llm.packing import gather

# Text bytes worked on at once, so that their arrays stay in the processor's cache;
# a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

LONG_SPAN = 255

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, ends, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], text: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``size`` text bytes."""
    for batch in batches:
        _, offsets = buffers(batch.column(text))
        for row, stop in row_ranges(offsets, size):
            yield batch.slice(row, stop - row)


def row_ranges(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows, first and end, of about ``size`` bytes."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    value = value ^ (value >> np.uint64(30))
    value = value * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(27)
    value *= np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _codes(fold_case: bool) -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    if fold_case:
        byte[65:91] += np.uint64(32)
    return mix((byte + np.uint64(1)) * _ODD)


_EXACT, _FOLDED = _codes(False), _codes(True)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_ODD, _INVERSE):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every span ``data[start:end]``, in time linear in the data.

    Sums modulo 2^64 can't tell some long texts of two letters apart, so spans of over
    ``LONG_SPAN`` bytes have a cryptographic hash.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for span in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        text = data[starts[span]:ends[span]]
        digest = blake2b(lower(text) if fold_case else text, digest_size=8).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes


def byte_class(members: bytes) -> np.ndarray:
    """Table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


@dataclass
class Spans:
    """Runs of bytes within rows: where each starts and ends, and its row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray  # index of each row's first span, with the total at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _spans(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> Spans:
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Spans(starts, ends, rows, np.searchsorted(rows, np.arange(len(offsets))))


def runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of bytes that are marked as inside, never across rows."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return _spans(np.flatnonzero(opens), np.flatnonzero(closes) + 1, offsets)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes of a class, never across rows."""
    return runs(inside[data], offsets)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as text."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[gather(starts, sizes)])).cast(pa.string())


def distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One example of every distinct span, and for each span the index of its example.

    Spans are told apart by their bytes; hashes only bring equal ones together.
    """
    _, example, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends - starts
    other = sizes != sizes[example[same]]
    for first, last in row_ranges(np.concatenate([[0], np.cumsum(np.where(other, 0, sizes))])):
        fits = np.flatnonzero(~other[first:last]) + first
        unlike = data[gather(starts[fits], sizes[fits])] != data[gather(starts[example[same[fits]]], sizes[fits])]
        if unlike.any():
            other[fits[np.unique(np.repeat(np.arange(len(fits)), sizes[fits])[unlike])]] = True
    if other.any():
        left = np.flatnonzero(other)
        seen: dict[bytes, int] = {}
        names = [seen.setdefault(data[a:b].tobytes(), len(seen)) for a, b in zip(starts[left].tolist(), ends[left].tolist(), strict=True)]
        first = left[np.unique(names, return_index=True)[1]]
        same[left] = len(example) + np.array(names)
        example = np.concatenate([example, first])
    return example, same


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Lines separated by a newline; every row has one line at least."""
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    first = np.searchsorted(rows, np.arange(len(offsets)))
    ends[first[1:] - 1] = offsets[1:]
    return Spans(starts, ends, rows, first)


def shingles(hashes: np.ndarray, spans: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within a row, and its first word's index."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = total * _ODD + hashes[k:k + n]
    at = np.flatnonzero(spans.rows[:n] == spans.rows[length - 1:])
    return mix(total[at]), at


def repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of (group, hash) pairs: which occur twice or more, and which are not the first."""
    n = len(hashes)
    again, later = np.zeros(n, bool), np.zeros(n, bool)
    if n:
        key = mix(hashes + mix(groups.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        later[order[1:][same]] = True
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
    return again, later


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any window of ``length`` from ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:n]) > 0


def per_row(flags: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``flags`` for each of ``n`` rows."""
    return np.bincount(rows, weights=flags, minlength=n).astype(np.int64)
