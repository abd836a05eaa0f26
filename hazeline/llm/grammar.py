"""Re-Pair compression of token ids into a grammar whose rules each expand to a pair of symbols.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). Instead of one pair at
a time, each pass replaces every pair that is more frequent than the two pairs overlapping it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hazeline.llm.arrays import (
    TOKEN_ID,
    leftmost_pairs,
    lengths_to_offsets,
    runs,
    sort_with_order,
)

# A rule costs three integers to store and saves one per use.
MIN_USES = 4
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbols below `first_rule` are token ids; `first_rule + r` expands to `left[r]`, `right[r]`.
    `lengths[r]` is the number of ids that rule `r` expands to.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def __len__(self) -> int:
        return int(self._symbol_starts[-1])

    def extract(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in `[start, stop)` without expanding symbols outside that range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), TOKEN_ID)
        start_idx = np.searchsorted(self._symbol_starts, start, "right") - 1
        stop_idx = np.searchsorted(self._symbol_starts, stop) if len(ids) else start_idx
        symbols = self.symbols[start_idx:stop_idx]
        positions = self._symbol_starts[start_idx:stop_idx] - start
        while len(symbols):
            # Rule symbols are written too; each is later overwritten by its leftmost token id.
            ids[positions[positions >= 0]] = symbols[positions >= 0]
            expandable = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[expandable] - self.first_rule
            positions = positions[expandable]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + self._widths[left]
            left_in_range = right_starts > 0
            right_in_range = right_starts < len(ids)
            symbols = np.concatenate([left[left_in_range], right[right_in_range]])
            positions = np.concatenate(
                [positions[left_in_range], right_starts[right_in_range]]
            )
        return ids

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    @cached_property
    def _symbol_starts(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.symbols])


def compress(
    ids: np.ndarray, min_uses: int = MIN_USES, min_gain: float = MIN_GAIN
) -> Grammar:
    """Compress `ids` by replacing pairs that occur at least `min_uses` times with rules.

    Stops once a pass saves at most a `min_gain` fraction of the symbols. Both thresholds trade
    compression ratio for speed; compression is always lossless.
    """
    symbols = ids.astype(TOKEN_ID)
    first_rule = int(symbols.max(initial=0)) + 1
    left = symbols[:0]
    right = symbols[:0]
    widths = np.ones(first_rule, TOKEN_ID)
    while len(symbols) > 1:
        positions, rules, example_positions = _choose_pairs(
            symbols, len(widths), min_uses
        )
        new_left = symbols[example_positions]
        new_right = symbols[example_positions + 1]
        symbols[positions] = len(widths) + rules
        symbols = np.delete(symbols, positions + 1)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        widths = np.append(widths, widths[new_left] + widths[new_right])
        if len(positions) <= min_gain * len(symbols):
            break
    return Grammar(first_rule, left, right, widths[first_rule:], symbols)


def _choose_pairs(
    symbols: np.ndarray, alphabet_size: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions to replace, the new rule for each, and one example position per rule."""
    keys, order = sort_with_order(symbols[:-1] * np.uint64(alphabet_size) + symbols[1:])
    run_offsets, counts = runs(keys)
    # Break frequency ties by pair id so that repeated subsequences are segmented consistently.
    priority = np.empty(len(keys), np.int64)
    priority[order] = np.repeat(counts << 32 | np.arange(len(counts)), counts)

    is_candidate = priority >= min_uses << 32
    is_candidate[1:] &= priority[1:] >= priority[:-1]
    is_candidate[:-1] &= priority[:-1] >= priority[1:]
    positions = np.flatnonzero(is_candidate)
    positions = positions[leftmost_pairs(positions)]

    pair_ids = priority[positions] & 0xFFFFFFFF
    is_frequent = np.bincount(pair_ids, minlength=len(counts)) >= min_uses
    selected = np.flatnonzero(is_frequent[pair_ids])
    return (
        positions[selected],
        lengths_to_offsets(is_frequent)[pair_ids[selected]],
        order[run_offsets[is_frequent]],
    )
