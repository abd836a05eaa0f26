"""Tokenization of UTF-8 texts on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from hazeline.llm.arrays import RaggedArray, gather_slices, splitmix64


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, stored as indices into a `vocabulary` of distinct byte strings."""

    vocabulary: RaggedArray
    texts: RaggedArray


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09 to 0x0D)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Convert A-Z to lowercase, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(texts.values | is_upper * np.uint8(0x20), texts.offsets)


def split_words(texts: RaggedArray, split_mask: np.ndarray | None = None) -> Words:
    """Split texts on whitespace and, optionally, before each visible byte set in `split_mask`."""
    visible_mask = is_visible(texts.values)
    start_mask = np.zeros(len(visible_mask) + 1, bool)
    start_mask[1:] = ~visible_mask
    start_mask[texts.offsets] = True
    start_mask = visible_mask & (
        start_mask[:-1] if split_mask is None else start_mask[:-1] | split_mask
    )

    word_bytes = texts.values[visible_mask]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(start_mask[visible_mask]), len(word_bytes))
    )
    encoded = words.to_arrow().dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(start_mask), texts.offsets)
    word_ids = RaggedArray(encoded.indices.to_numpy(), text_offsets)
    return Words(RaggedArray.from_arrow(encoded.dictionary), word_ids)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Return a 64-bit hash of each word in each text. Hashes are stable across batches."""
    visible_mask = is_visible(texts.values)
    continues_word = np.zeros(len(visible_mask) + 1, bool)
    continues_word[1:-1] = visible_mask[:-1] & visible_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(visible_mask & ~continues_word[:-1])
    stops = np.flatnonzero(visible_mask & ~continues_word[1:]) + 1
    lengths = (stops - starts).astype(np.uint64)

    # A word of up to 16 bytes is fully determined by its length and its first and last 8 bytes.
    uint64_view = np.ndarray(
        len(visible_mask), "<u8", np.pad(texts.values, (0, 8)), strides=(1,)
    )
    hashes = (
        splitmix64(uint64_view[starts] << 64 - 8 * np.minimum(lengths, 8)) + lengths
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    hashes[over_8_idx] = splitmix64(
        splitmix64(hashes[over_8_idx]) ^ uint64_view[stops[over_8_idx] - 8]
    )
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    long_words = as_bytes(
        gather_slices(texts.values, starts[over_16_idx], stops[over_16_idx])
    )
    hashes[over_16_idx] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def as_bytes(rows: RaggedArray) -> list[bytes]:
    """Convert each row to a Python bytes object."""
    return rows.to_arrow().to_numpy(zero_copy_only=False).tolist()
