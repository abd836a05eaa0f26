"""Byte-pair encoding (BPE) and decoding, with merges vectorised across words in numpy.

The output matches the `tokenizers` library for byte-level BPE tokenizer files. That library is
used only for normalisation and pre-tokenization, since both depend on its Unicode tables.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hazeline.llm.arrays import (
    TOKEN_ID,
    RaggedArray,
    leftmost_pairs,
    concat_ranges,
    run_starts,
    runs,
)
from hazeline.llm.batches import Columns, WorkerSingleton, convert_column
from hazeline.llm.tokenizer import WordCache, read_tokenizer
from hazeline.llm.words import as_bytes

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FOR_ADDED = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace `text` with token `ids`, encoding rows separately. Empty or null text has no ids."""
    codec = WorkerSingleton(docs.sparkSession, Codec, read_tokenizer(tokenizer_file))

    def encode_batch(texts: pa.Array) -> Columns:
        return [codec.get().encode(RaggedArray.from_arrow(texts)).to_arrow()]

    return convert_column(docs, "text", encode_batch, "ids binary")


def decode(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace `ids` with decoded `text`, keeping special tokens and skipping null/unknown ids."""
    codec = WorkerSingleton(rows.sparkSession, Codec, read_tokenizer(tokenizer_file))

    def decode_batch(ids: pa.Array) -> Columns:
        return [codec.get().decode(RaggedArray.from_arrow(ids, TOKEN_ID))]

    return convert_column(rows, "ids", decode_batch, "text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace `text` with its token `ids` and `decoded`, the result of decoding those ids."""
    codec = WorkerSingleton(docs.sparkSession, Codec, read_tokenizer(tokenizer_file))

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = codec.get().encode(RaggedArray.from_arrow(texts))
        return [ids.to_arrow(), codec.get().decode(ids)]

    return convert_column(docs, "text", round_trip_batch, "ids binary, decoded string")


class MergeTable:
    """Lookup table of BPE merges, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        # Prepend a sentinel below all keys so every binary search returns a valid index.
        self._keys = np.append(-1, keys[order])
        self._ranks = np.append(_NO_MERGE, order)

        ranks = np.arange(len(keys))
        last_creation_rank = np.full(int(merges.max(initial=0)) + 1, -1)
        np.maximum.at(last_creation_rank, self._merged, ranks)
        self._ordered = bool(
            np.all(
                np.maximum(last_creation_rank[left], last_creation_rank[right]) < ranks
            )
        )

        token_lengths = [1] * len(last_creation_rank)
        for left_id, right_id, merged_id in merges.reshape(-1, 3).tolist():
            token_lengths[merged_id] = token_lengths[left_id] + token_lengths[right_id]
        self._longest_token = max(token_lengths)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Repeatedly merge the lowest-ranked pair in every word until no merge applies.

        If no merge can create a higher-priority pair, as holds for trained vocabularies, each pass
        merges every occurrence of the pair and processes distant parts of a long word in parallel.
        Otherwise each pass merges only the leftmost occurrence.
        """
        symbols = words.values.astype(np.int64)
        word_ids = words.owners()
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_starts, lengths = runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            active = min_ranks != _NO_MERGE
            finished.append((symbols[~active], word_ids[~active]))

            if self._ordered and lengths.max() > 2 * self._longest_token:
                positions = self._lowest_nearby(ranks, word_starts, lengths)
            else:
                positions = np.flatnonzero(active & (ranks == min_ranks))
            positions = positions[
                (
                    leftmost_pairs(positions)
                    if self._ordered
                    else run_starts(word_ids[positions])
                )
            ]
            symbols[positions], ranks[positions] = self._merged[ranks[positions]], -1
            active[positions + 1] = False
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, np.maximum(merged - 1, 0)])
            ranks[changed] = self._rank_pairs(symbols, word_ids, changed)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        token_ids = symbols[np.argsort(word_ids, kind="stable")].astype(TOKEN_ID)
        return RaggedArray.of_lengths(
            token_ids, np.bincount(word_ids, minlength=len(words))
        )

    def _lowest_nearby(
        self, ranks: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Locate the pairs with the lowest rank in their block of a word and both adjacent blocks.

        The block size is the longest token length, so no earlier merge can extend to such a pair.
        """
        block_counts = -(-lengths // self._longest_token)
        block_indices = concat_ranges(0, block_counts)
        block_starts = (
            np.repeat(word_starts, block_counts) + block_indices * self._longest_token
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        prev_min = np.where(block_indices > 0, np.roll(block_min, 1), block_min)
        next_min = np.where(
            np.roll(block_indices, -1) > 0, np.roll(block_min, -1), block_min
        )
        merge_ranks = np.where(
            (block_min <= prev_min)
            & (block_min <= next_min)
            & (block_min != _NO_MERGE),
            block_min,
            -1,
        )
        positions = np.flatnonzero(
            ranks == np.repeat(merge_ranks, np.diff(block_starts, append=len(ranks)))
        )

        # Runs of a repeated symbol merge left to right, so defer a run until its start is selected.
        run_offsets, run_lengths = runs(positions - np.arange(len(positions)))
        return positions[
            np.repeat(
                ranks[positions[run_offsets] - 1] != ranks[positions[run_offsets]],
                run_lengths,
            )
        ]

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx] << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self._keys, keys, "right") - 1
        mergeable = (
            (self._keys[key_idx] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (right_idx > left_idx)
        )
        return np.where(mergeable, self._ranks[key_idx], _NO_MERGE)


class Codec:
    """Batch text encoder and decoder for a single tokenizer file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self.encode = WordCache(spec, self._encode_strings)

        preprocessor_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_spec))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int64
        )
        for char in alphabet:
            self._inner_ids[ord(char)] = vocab[char]
            self._final_ids[ord(char)] = vocab[char + suffix]

        self._restores_bytes = spec["decoder"] is not None
        self._spellings = _spellings(vocab | self._added, self._restores_bytes)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids. Tokens are space-separated if the tokenizer has no decoder."""
        clipped_ids = np.minimum(ids.values, len(self._spellings) - 1)
        texts = self._spellings.take(clipped_ids).joined(ids.offsets)
        if self._restores_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in as_bytes(texts)], pa.utf8()
            )
        return pc.binary_slice(texts.to_arrow(), 0, -1).cast(pa.utf8())

    def _encode_strings(self, strings: list[str]) -> RaggedArray:
        """Encode strings, merging each distinct piece once. Added tokens map directly to ids."""
        piece_to_index: dict[str | int, int] = {
            token_id: i for i, token_id in enumerate(self._added.values())
        }
        piece_indices, offsets = [], [0]
        for string in strings:
            piece_indices += [
                piece_to_index.setdefault(piece, len(piece_to_index))
                for piece in self._pieces(string)
            ]
            offsets.append(len(piece_indices))

        added_ids = np.fromiter(self._added.values(), TOKEN_ID)
        merged = self._merges.apply(
            self._symbols(list(piece_to_index)[len(added_ids) :])
        )
        lengths = np.append(np.ones(len(added_ids), np.int64), merged.lengths)
        ids = RaggedArray.of_lengths(np.append(added_ids, merged.values), lengths)
        return ids.take(np.array(piece_indices, np.int64)).joined(np.array(offsets))

    def _pieces(self, string: str) -> Iterator[str | int]:
        for i, part in enumerate(self._added_pattern.split(string)):
            if i % 2:
                yield self._added[part]
            else:
                yield from (
                    piece for piece, _ in self._pre_split(self._normalize(part))
                )

    def _symbols(self, pieces: list[str]) -> RaggedArray:
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = RaggedArray.of_lengths(
            self._inner_ids[code_points], list(map(len, pieces))
        )
        last_positions = symbols.offsets[1:] - 1
        symbols.values[last_positions] = self._final_ids[code_points[last_positions]]
        return symbols


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable Latin-1 maps to itself; other bytes use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _spellings(ids: dict[str, int], restore_bytes: bool) -> RaggedArray:
    """Return the decoded bytes for each token id, plus a final empty row for unknown ids."""
    alphabet = _byte_alphabet()
    rows = [b""] * (max(ids.values()) + 2)
    for token, token_id in ids.items():
        if not restore_bytes:
            rows[token_id] = f"{token} ".encode()
        elif alphabet.keys() >= set(token):
            rows[token_id] = bytes(map(alphabet.get, token))
        else:
            rows[token_id] = token.encode()
    return RaggedArray.from_arrow(pa.array(rows))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    is_byte_level = '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
    if model["type"] != "BPE" or not is_byte_level or decoder["type"] != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [name for name in _UNSUPPORTED if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_FOR_ADDED
        if any(t[name] for t in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
