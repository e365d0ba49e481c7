"""Words and word shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A column is handled in slices of a few megabytes, so memory stays bounded whatever the batch size; a
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_BYTES = np.arange(256)
#: Byte values with A-Z turned into a-z and nothing else changed.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words parted by ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
    | (_BYTES >= 128)
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits; equal values stay equal."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """Places of the distinct values of ``keys``, one each, in order; without sorting them all."""
    bits = max(int(len(keys)).bit_length() + 1, 4)
    slot = (mixed(keys.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    holder = np.empty(1 << bits, np.int64)
    places = np.arange(len(keys))
    holder[slot] = places
    held = holder[slot]
    mine = held == places
    crowded = np.flatnonzero(keys[held] != keys)
    if len(crowded):
        mine[crowded[np.unique(keys[crowded], return_index=True)[1]]] = True
    return np.flatnonzero(mine)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct values of ``keys``, one each, and for every key which of them it equals; without sorting."""
    bits = max(int(len(keys)).bit_length() + 1, 4)
    slot = (mixed(keys) >> np.uint64(64 - bits)).astype(np.int64)
    holder = np.empty(1 << bits, np.int64)
    holder[slot] = np.arange(len(keys))
    held = holder[slot]
    mine = held == np.arange(len(keys))
    which = (np.cumsum(mine) - 1)[held]
    places = np.flatnonzero(mine)
    crowded = np.flatnonzero(keys[held] != keys)
    if len(crowded):
        _, first, again = np.unique(keys[crowded], return_index=True, return_inverse=True)
        which[crowded] = len(places) + again
        places = np.concatenate([places, crowded[first]])
    return places, which


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, SLICE_BYTES)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors))
        _powers[0] = (made[0], made[1])
    return _powers[0]


def run_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that begin at ``start`` (ascending, from 0) and together make up ``data``."""
    power, inverse = _powers_to(len(data))
    return mixed(np.add.reduceat((data + np.uint64(1)) * power[: len(data)], start) * inverse[start])


@dataclass
class Words:
    """The words of a slice: text number, hash, and start and length in ``data`` (lower-cased bytes)."""

    n_texts: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    length: np.ndarray
    data: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where the words of each text begin, with the total at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole rows of up to ``max_bytes`` (a longer text stands alone), with their first row."""
    column = pc.fill_null(column, "")
    size = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield first, column.slice(first, end - first)
        first = end


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls and the offsets of its texts in them."""
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def words_of(column: pa.Array, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into runs of the bytes marked in ``is_word``, with A-Z lower-cased."""
    raw, at = buffer_of(column)
    data = LOWER[raw]
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = at[:-1][at[:-1] < len(data)]
    begins[borders] = inside[borders]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(len(column), none, none.astype(np.uint64), none, none, data)
    power, inverse = _powers_to(len(data))
    weighed = np.where(inside, data + np.uint64(1), np.uint64(0)) * power[: len(data)]
    sums = np.add.reduceat(weighed, start) * inverse[start]
    length = np.add.reduceat(inside, start, dtype=np.int64)
    text = np.searchsorted(at, start, side="right") - 1
    return Words(len(column), text, mixed(sums), start, length, data)


def shingles(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``n`` words; a text with fewer words gives all as one."""
    total = len(words.hash)
    bounds = words.bounds()
    sizes = np.diff(bounds)
    runs = np.zeros(max(total - n + 1, 0), np.uint64)
    for k in range(n):
        runs = runs * _BASE + words.hash[k : k + len(runs)]
    whole = words.text[: len(runs)] == words.text[n - 1 :] if len(runs) else np.zeros(0, bool)
    text, found = words.text[: len(runs)][whole], runs[whole]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        folded = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = sizes[short] > k
            folded[has] = folded[has] * _BASE + words.hash[bounds[short[has]] + k]
        text, found = np.concatenate([text, short]), np.concatenate([found, mixed(folded + sizes[short].astype(np.uint64))])
        order = np.argsort(text, kind="stable")
        text, found = text[order], found[order]
    return text, mixed(found)
