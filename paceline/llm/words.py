"""Texts of an Arrow column as byte arrays, and their words as hashes.

All functions work on the column's own UTF-8 buffer, so a whole batch of
documents is handled by a few array operations, without a Python object per
word. Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the len+1 offsets of its rows."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def fold_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A byte map: 0 for separators, A-Z in lower case if asked, other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Everything in ASCII that is neither a letter nor a digit separates words.
ALNUM = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))


#: Everything in ASCII that isn't a letter separates words.
LETTERS = fold_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: list[np.ndarray] = []


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n (or more) powers of the hash base modulo 2**64, and those of its inverse."""
    if not _tables or len(_tables[0]) < n:
        size = max(n, _BLOCK)
        _tables[:] = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
    return _tables[0], _tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_starts(folded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a word begins; words end at a zero byte or with their document."""
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(folded)]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def word_ends(folded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The position after each word's last byte, in the order of `word_starts`."""
    inside = folded != 0
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    stops[lasts] = inside[lasts]
    return np.flatnonzero(stops) + 1


def hash_spans(folded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next; zero bytes don't count.

    It is a polynomial in the bytes, summed for all spans of a block at once;
    blocks end between spans, so memory stays small.
    """
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + _BLOCK)))
        begin, end = starts[lo], starts[hi] if hi < len(starts) else len(folded)
        up, down = power_tables(end - begin)
        at = starts[lo:hi] - begin
        hashes[lo:hi] = np.add.reduceat(folded[begin:end] * up[: end - begin], at) * down[at]
        lo = hi
    return mix(hashes)


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's 64-bit hash and start, in order, and the rows' len+1 offsets into them."""
    folded = table[data]
    starts = word_starts(folded, offsets)
    return hash_spans(folded, starts), starts, np.searchsorted(starts, offsets)


def hash_prefixes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the first `size` bytes of each word, or of all its bytes if it has fewer."""
    ends = offsets[1:][np.searchsorted(offsets, starts, "right") - 1]
    hashes = np.zeros(len(starts), np.uint64)
    inside = np.ones(len(starts), bool)
    for j in range(size):
        at = starts + j
        letter = table[data[np.minimum(at, len(data) - 1)]]
        inside &= (at < ends) & (letter != 0)
        hashes = np.where(inside, hashes * np.uint64(_BASE) + letter, hashes)
    return mix(hashes)


def hash_word(word: str) -> np.uint64:
    """The hash that `hash_words` gives this one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), np.arange(256, dtype=np.uint8))[0][0]
