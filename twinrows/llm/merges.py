"""What two neighbouring symbols of a byte-pair vocabulary merge into, and ragged arrays."""

from __future__ import annotations

import numpy as np

NEVER = np.int32(2**31 - 1)


class MergeTable:
    """Looks up many symbol pairs at once: the rank of their merge (lower goes first) and the symbol it makes."""

    def __init__(self, symbols: dict, ranks: dict):
        """``symbols`` maps each piece to its number, ``ranks`` each piece that merging may make to its rank."""
        found = []
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank, symbols[piece]))
        table = np.array(sorted(found), np.int64).reshape(-1, 3)
        self.keys = np.append(table[:, 0], np.int64(2**63 - 1))
        self.ranks = np.append(table[:, 1].astype(np.int32), NEVER)
        self.made = np.append(table[:, 2].astype(np.int32), np.int32(-1))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if the pair doesn't merge) and merged symbol of each pair."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER), self.made[at]


def alternate(at: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Of ascending positions whose pairs may overlap, those that merge when going from left to right.

    ``follows`` says which positions overlap the one before them; in a chain
    of overlapping pairs every other one merges.
    """
    if not follows.any():
        return at
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]


def gather(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``chosen`` of a ragged array, one after the other, and their lengths. Row i is ``values[starts[i]:starts[i + 1]]``."""
    lengths = starts[chosen + 1] - starts[chosen]
    shift = starts[chosen] - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths
