"""Vectorised computation of shingle sets and MinHash signatures for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from hazeline.llm.arrays import RaggedArray, chunk_slices, run_starts, splitmix64
from hazeline.llm.words import as_bytes, lower_ascii, split_words

BAND_MASK = 0xFF

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 15
_MARGIN_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least `min_percent`.

    With the defaults, the false negative probability is 5e-6 at 80% similarity and 6e-9 at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.bands <= BAND_MASK + 1:
            raise ValueError(f"bands must be from 1 to {BAND_MASK + 1}")

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
        `shingle_words` words produces one shingle, and a text with no words produces none.
        """
        words = split_words(lower_ascii(texts))
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )
        ids = words.texts
        n_words = len(words.texts.values)
        word_hashes = np.pad(vocab_hashes[ids.values], (0, self.shingle_words))
        remaining = np.repeat(ids.offsets[1:], ids.lengths) - np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        for step in range(self.shingle_words):
            hashes = hashes * _ROLLING_HASH_BASE + word_hashes[
                step : step + n_words
            ] * (step < remaining)
        hashes = splitmix64(hashes)

        counts = np.maximum(ids.lengths - self.shingle_words + 1, ids.lengths > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + n]) for start, n in zip(ids.offsets, counts)
        )
        shingles = [row[run_starts(row)] for row in sorted_hashes]
        return RaggedArray.of_lengths(
            np.concatenate([hashes[:0], *shingles]), list(map(len, shingles))
        )

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each shingle set's signature using universal multiply-add-shift hashes."""
        n_hashes = self.bands * self.band_rows
        factors, addends = splitmix64(
            np.arange(2 * n_hashes) + (self.seed << 32)
        ).reshape(2, -1)
        min_hashes = np.zeros((n_hashes, len(shingles)), np.uint64)
        non_empty_rows = np.flatnonzero(shingles.lengths)
        for chunk in chunk_slices(shingles.lengths[non_empty_rows], _HASH_BATCH_SIZE):
            rows = non_empty_rows[chunk]
            start = shingles.offsets[rows[0]]
            stop = shingles.offsets[rows[-1] + 1]
            keys = shingles.values[start:stop] >> np.uint64(32)
            offsets = shingles.offsets[rows] - start
            hashed = np.empty_like(keys)
            for hash_idx in range(n_hashes):
                np.multiply(keys, factors[hash_idx], out=hashed)
                hashed += addends[hash_idx]
                min_hashes[hash_idx, rows] = np.minimum.reduceat(hashed, offsets)
        return np.ascontiguousarray(min_hashes.T >> np.uint64(32), np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per signature and band. `BAND_MASK` bits hold the band index."""
        banded = signatures.reshape(-1, self.bands, self.band_rows)
        keys = np.zeros(banded.shape[:2], np.uint64)
        for row in range(self.band_rows):
            keys = splitmix64(keys + banded[:, :, row])
        return keys.view(np.int64) & ~BAND_MASK | np.arange(self.bands)

    def may_match(self, hash_matches: np.ndarray) -> np.ndarray:
        """Flag the pairs with enough matching signature values to justify an exact comparison."""
        n_hashes = self.bands * self.band_rows
        threshold = self.min_percent / 100
        margin = _MARGIN_DEVIATIONS * math.sqrt(n_hashes * threshold * (1 - threshold))
        return hash_matches.sum(axis=1) >= n_hashes * threshold - margin

    def first_shared_band(self, hash_matches: np.ndarray) -> np.ndarray:
        """Return the index of each pair's first fully matching band, assuming there is one."""
        return (
            hash_matches.reshape(-1, self.bands, self.band_rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def matches(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets `min_percent`."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )
