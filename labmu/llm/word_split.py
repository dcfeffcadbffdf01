"""Cut texts into the words that byte-pair vocabularies are made for."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

_WHITE, _LETTER, _NUMBER, _OTHER = range(4)
_TAILS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


@cache
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    # Code points from the fourth plane on are no letters or numbers.
    kinds = "".join(unicodedata.category(chr(code))[0] for code in range(0x40000)).encode()
    table = np.full(0x110000, _OTHER, np.uint8)
    first = np.frombuffer(kinds, np.uint8)
    table[np.flatnonzero(first == ord("L"))] = _LETTER
    table[np.flatnonzero(first == ord("N"))] = _NUMBER
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _WHITE
    return table


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 bytes starts, and its class."""
    places = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[places].astype(np.int32)
    longer = np.flatnonzero(codes >= 0x80)
    lead, at = codes[longer], places[longer]
    extra = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x3F >> extra)
    for k in range(1, 4):
        has = extra >= k
        code[has] = code[has] << 6 | data[at[has] + k] & 0x3F
    codes[longer] = code
    return places, _classes()[codes]


def split_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words without white space, and each row's first word.

    As ``split``, but spaces belong to no word and each number is a word of its own.
    """
    places, kind = _characters(data)
    n = len(places)
    row_start = np.zeros(n + 1, bool)
    row_start[np.searchsorted(places, offsets)] = True
    opens = row_start.copy()
    opens[1:n] |= (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
    _cut_tails(data, places, opens, row_start)
    first = np.flatnonzero(opens[:n])
    starts = places[first]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    word = kind[first] != _WHITE
    starts, ends = starts[word], ends[word]
    return starts, ends, np.searchsorted(starts, offsets)


def _cut_tails(data: np.ndarray, places: np.ndarray, opens: np.ndarray, row_start: np.ndarray) -> None:
    """Make the tail of a contraction a word where a quote starts one."""
    n = len(places)
    quote = np.flatnonzero((data[places] == 39) & opens[:n])
    for tail in _TAILS:
        fits = quote[quote + len(tail) < n]
        for k, letter in enumerate(tail, 1):
            fits = fits[(data[places[fits + k]] == letter) & ~row_start[fits + k]]
        opens[fits + 1] = False
        opens[fits + 1 + len(tail)] = True


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in the bytes, and each row's first word with the total at the end.

    A word is an English contraction's tail ('s 't 're 've 'm 'll 'd), a run of
    letters, of numbers or of other characters with one space before it if there
    is one, or white space: a run but for its last character if a word follows.
    """
    places, kind = _characters(data)
    n = len(places)
    row_start = np.zeros(n + 1, bool)
    row_start[np.searchsorted(places, offsets)] = True
    opens = row_start.copy()
    opens[1:n] |= kind[1:] != kind[:-1]
    before = np.flatnonzero((kind[:-1] == _WHITE) & (kind[1:] != _WHITE) & ~row_start[1:n]) if n else places
    opens[before] = True
    opens[before[data[places[before]] == 32] + 1] = False
    _cut_tails(data, places, opens, row_start)
    starts = places[opens[:n]]
    return starts, np.searchsorted(starts, offsets)
