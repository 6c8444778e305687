"""An indexable skip list for vectorized conversion of text unit ranks to code point offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattloom.llm.batches import splitmix64

_FAN_OUT = 4
_SENTINEL_SPAN = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SkipListLevel:
    """One level: each node's forward link width in ``units`` and ``chars``, and its index one level ``down``."""

    units: np.ndarray
    chars: np.ndarray
    down: np.ndarray


class SkipList:
    """Skip list with a base node before each unit and one at the end. Each level promotes about a quarter of its nodes.

    Promotion uses a hash instead of a random number, so a retried task builds the same list.
    """

    def __init__(self, unit_chars: np.ndarray) -> None:
        units = np.ones(len(unit_chars), np.int64)
        chars = unit_chars.astype(np.int64)
        down, self.lanes = np.arange(len(units) + 1), []
        while True:
            self.lanes.append(
                SkipListLevel(
                    np.append(units, _SENTINEL_SPAN), np.append(chars, 0), down
                )
            )
            if len(units) <= _FAN_OUT:
                return
            is_promoted = (
                splitmix64(np.arange(len(units)) + (len(self.lanes) << 48)) % _FAN_OUT
                == 0
            )
            is_promoted[0] = True
            promoted_indices = np.flatnonzero(is_promoted)
            down = np.append(promoted_indices, len(units))
            units = np.add.reduceat(units, promoted_indices)
            chars = np.add.reduceat(chars, promoted_indices)

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, for each rank in ``ranks``.

        Each search follows forward links that don't overshoot its rank, accumulating both widths, then descends a level.
        """
        node = np.zeros(len(ranks), np.int64)
        chars = np.zeros(len(ranks), np.int64)
        remaining = ranks.astype(np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active := active[level.units[node[active]] <= remaining[active]]):
                remaining[active] -= level.units[node[active]]
                chars[active] += level.chars[node[active]]
                node[active] += 1
            node = level.down[node]
        return chars
