"""Suffix array construction for repetitive text using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A trigger is a short
window with a small rolling hash, and a phrase runs from one trigger through the next. Identical
text yields identical phrases, so the distinct phrases (the dictionary) and their sequence (the
parse) are small. No phrase suffix is a proper prefix of another, so text suffixes can be sorted by
phrase suffix first and by the remaining parse suffix second.
"""

from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import (
    RaggedArray,
    gather_slices,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_starts,
    runs,
    sort_with_order,
)

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_COMPARE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser with `width`-byte triggers (a power of two), averaging one per `period` windows."""

    width: int
    period: int

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the Karp-Rabin hash of the window at each position by doubling its width."""
        hashes = np.pad(data, (0, self.width - 1)).astype(np.uint64) + np.uint64(1)
        width = 1
        while width < self.width:
            combined = hashes[:-width] * np.uint64(
                pow(_ROLLING_HASH_BASE, width, 1 << 64)
            )
            combined += hashes[width:]
            hashes, width = combined, 2 * width
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(_ROLLING_HASH_BASE)
        return hashes

    def triggers(self, texts: RaggedArray, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of triggers that do not cross a text boundary."""
        positions = np.flatnonzero(hashes <= np.uint64(((1 << 64) - 1) // self.period))
        return positions[
            positions + self.width <= texts.offsets[texts.rows_at(positions) + 1]
        ]

    def sort_suffixes(
        self, texts: RaggedArray, hashes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return `starts` sorted in suffix order. Each suffix stops at the end of its own text."""
        phrase_starts = np.union1d(
            texts.offsets[:-1][texts.lengths > 0], self.triggers(texts, hashes)
        )
        next_starts = np.append(phrase_starts[1:], len(texts.values))
        is_last = next_starts == texts.offsets[texts.rows_at(phrase_starts) + 1]
        phrases = gather_slices(
            texts.values, phrase_starts, next_starts + self.width * ~is_last
        )
        encoded = phrases.to_arrow().dictionary_encode()
        dictionary = RaggedArray.from_arrow(encoded.dictionary, texts.values.dtype)
        dict_offsets = dictionary.offsets[encoded.indices.to_numpy()]

        dict_ranks = suffix_ranks(dictionary)
        parse = RaggedArray(
            dict_ranks[dict_offsets], np.searchsorted(phrase_starts, texts.offsets)
        )
        next_parse_ranks = np.roll(suffix_ranks(parse), -1) * ~is_last

        phrase_idx = np.repeat(
            np.arange(len(phrase_starts)), next_starts - phrase_starts
        )[starts]
        phrase_suffix_ranks = dict_ranks[
            (dict_offsets - phrase_starts)[phrase_idx] + starts
        ]
        keys = (
            phrase_suffix_ranks * (len(phrase_starts) + 1)
            + next_parse_ranks[phrase_idx]
        )
        return starts[sort_with_order(keys.view(np.uint64))[1]]

    def repeated_windows(self, texts: RaggedArray, length: int) -> np.ndarray:
        """Return a mask of the positions whose `length`-byte window also occurs elsewhere.

        Identical windows are adjacent in the suffix array. Hashes are used only to rule out
        adjacent pairs; the remaining candidates are compared byte by byte.
        """
        is_repeated = np.zeros(len(texts.values), bool)
        starts = concat_ranges(
            texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0)
        )
        if len(starts) > 1:
            hashes = self.hashes(texts.values)
            order = self.sort_suffixes(texts, hashes, starts)
            candidates = np.flatnonzero(
                ~run_starts(hashes[order], hashes[order + length - self.width])
            )
            left, position_order = sort_with_order(order[candidates].view(np.uint64))
            left = left.view(np.int64)
            right = order[candidates - 1][position_order]
            is_equal = _compare_windows(texts.values, left, right, length)
            is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
        return is_repeated


def suffix_ranks(rows: RaggedArray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Ranks start at 1; equal suffixes tie.

    Each suffix stops at the end of its row. Each pass sorts only the suffixes that are still tied.
    """
    size = len(rows.values)
    tied = np.arange(size)
    ranks = np.ones(size + 1, np.int64)
    suffix_lengths = np.repeat(rows.offsets[1:], rows.lengths) - tied
    bits = (int(rows.values.max(initial=0)) + 1).bit_length()
    depth = max(1, (63 - size.bit_length()) // bits)
    symbols = np.pad(rows.values.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys = keys << bits | symbols[step : step + size] * (step < suffix_lengths)

    while len(tied):
        keys, order = sort_with_order(keys.view(np.uint64))
        tied = tied[order]
        prev_ranks = ranks[tied]
        run_offsets, counts = runs(keys)
        ranks[tied] = (
            prev_ranks + np.repeat(run_offsets, counts) - np.repeat(*runs(prev_ranks))
        )
        tied = tied[np.repeat(counts > 1, counts) & (suffix_lengths[tied] >= depth)]
        keys = ranks[tied] * (size + 1) + ranks[tied + depth] * (
            suffix_lengths[tied] > depth
        )
        depth *= 2
    return ranks[:size]


def _compare_windows(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Test window pairs for equality. Pairs at consecutive positions share a single byte scan."""
    run_offsets, counts = runs(left - np.arange(len(left)), right - left)
    matches = [np.zeros(0, bool)]
    for chunk in chunk_slices(counts + length, _COMPARE_BATCH_SIZE):
        first = run_offsets[chunk]
        sizes = counts[chunk] + length - 1
        mismatches = (
            data[concat_ranges(left[first], sizes)]
            != data[concat_ranges(right[first], sizes)]
        )
        prefix_sums = lengths_to_offsets(mismatches)
        starts = concat_ranges(lengths_to_offsets(sizes)[:-1], counts[chunk])
        matches.append(prefix_sums[starts + length] == prefix_sums[starts])
    return np.concatenate(matches)
