"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

Texts come as one Arrow column and are read in place as UTF-8 bytes. A word is
a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 500

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_CODES[_BLANK] = 0


class Block(NamedTuple):
    """Some neighbouring texts of a column: their bytes, and where each text begins and the last one ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about ``size`` bytes and at most ``BLOCK_TEXTS`` texts; a longer text has a block of its own. Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1, first + 1)
        last = min(last, first + BLOCK_TEXTS)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 2**64))


def words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the block's words in order, and the index of each text's first word (with the end as last entry).

    A word's hash is a polynomial in its bytes, read off running sums over
    pieces of ``BLOCK_BYTES``; a word that a piece cuts is put together again.
    """
    data, offsets = block.data, block.offsets
    solid = ~_BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    hashes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), BLOCK_BYTES):
        piece = data[low : low + BLOCK_BYTES]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _UP[: len(piece)], out=total[1:])
        a, b = np.searchsorted(starts, [low, low + len(piece)])
        here = starts[a:b] - low
        if a and (not len(here) or here[0]) and solid[low]:
            reach = int(here[0]) if len(here) else len(piece)
            ahead = pow(_BASE, low - int(starts[a - 1]), 2**64)
            hashes[a - 1] += np.uint64(int(total[reach]) * ahead % 2**64)
        if len(here):
            # Blanks add nothing, so the sum up to the next word's start is the word's own.
            ends = np.append(here[1:], len(piece))
            hashes[a:b] += (total[ends] - total[here]) * _DOWN[here]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted hashes; a shorter text is one shingle, an empty one has none."""
    hashes, first = words(block)
    step = np.uint64(_BASE)
    whole = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        whole = whole * step + hashes[k : k + len(whole)]
    whole = mix(whole)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(whole[a : b - size + 1]))
        elif b > a:
            one = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                one = one * step + hashes[k : k + 1]
            out.append(mix(one))
        else:
            out.append(whole[:0])
    return out
