"""Text encoding using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazeline.llm.arrays import TOKEN_ID, RaggedArray
from hazeline.llm.batches import WorkerSingleton
from hazeline.llm.words import as_bytes, is_ascii_letter, is_visible, split_words

DEFAULT_FILE = "word_bpe_49k.json"
CACHED_WORDS = 700_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 4096
_WORDS_PER_LINE = 64
_SEPARATOR = " \0 "

# Tokenizer pipeline steps that allow each word to be encoded independently: whitespace is
# dropped, and letters, digits and other characters never share a token.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the word-level tokenizer in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def library_encoder(
    spark: SparkSession, path: str | None = None
) -> WorkerSingleton["LibraryEncoder"]:
    """Create a per-worker `LibraryEncoder`. Executors do not need a copy of the file."""
    return WorkerSingleton(spark, LibraryEncoder, read_tokenizer(path))


class WordCache:
    """Encoder that caches token ids per word when the tokenizer encodes words independently.

    For other tokenizers, it falls back to calling `encode` on whole texts. The output is identical.
    """

    def __init__(
        self, config: dict, encode: Callable[[list[str]], RaggedArray]
    ) -> None:
        self._encode = encode
        self.wordwise = _encodes_words_independently(config)
        self._folds_case = {"type": "Lowercase"} in _steps(
            config["normalizer"], "normalizers"
        )
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        if not self.wordwise:
            return self._encode(
                [text.decode(errors="replace") for text in as_bytes(texts)]
            )
        if self._folds_case:
            texts = RaggedArray(_lower_initials(texts.values), texts.offsets)
        words = split_words(texts, _punctuation_after_letters(texts.values))
        ids = self._look_up(as_bytes(words.vocabulary))
        return ids.take(words.texts.values).joined(words.texts.offsets)

    def _look_up(self, words: list[bytes]) -> RaggedArray:
        ids_per_word = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded = self._encode([words[i].decode(errors="replace") for i in indices])
            for i, ids in zip(indices, as_bytes(encoded)):
                ids_per_word[i] = ids
        # Evict the newest entries first (LIFO), since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(cache_misses) - CACHED_WORDS)
        ):
            self._known.popitem()
        cacheable = (
            i for i in cache_misses if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._known.update((words[i], ids_per_word[i]) for i in cacheable)
        byte_lengths = np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))
        return RaggedArray.of_lengths(
            np.frombuffer(b"".join(ids_per_word), TOKEN_ID), byte_lengths // 4
        )


class LibraryEncoder:
    """Encodes whole texts with the `tokenizers` library, without adding special tokens."""

    def __init__(self, source: str) -> None:
        self.encode = WordCache(json.loads(source), self._encode_strings)
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._separator = self._encode_each([_SEPARATOR]).values

    def encode_documents(self, texts: RaggedArray, end_id: int) -> RaggedArray:
        """Encode each text and append `end_id` to its token ids."""
        ids = self.encode(texts)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_strings(self, strings: list[str]) -> RaggedArray:
        """Encode strings, batching words into lines delimited by a rare token where possible.

        This amortises the per-call overhead, which is as high as the cost of encoding a word.
        """
        if self.encode.wordwise and len(self._separator) == 1:
            line_starts = range(0, len(strings), _WORDS_PER_LINE)
            lines = [
                _SEPARATOR.join([*strings[i : i + _WORDS_PER_LINE], ""])
                for i in line_starts
            ]
            ids = self._encode_each(lines).values
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(strings):
                return RaggedArray.of_lengths(
                    np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
                )
        return self._encode_each(strings)

    def _encode_each(self, strings: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return RaggedArray.of_lengths(
            np.fromiter(chain(*ids), TOKEN_ID), list(map(len, ids))
        )


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    other_steps = [*_steps(config["normalizer"], "normalizers"), *pre_tokenizers[1:]]
    is_wordwise = pre_tokenizers[:1] == [_WORDWISE_SPLIT] and all(
        s in _WORDWISE_NORMALIZERS for s in other_steps
    )
    added_tokens_are_tags = all(
        re.fullmatch(r"<[^\s.,]+>", token["content"]) and not token["normalized"]
        for token in config["added_tokens"]
    )
    return is_wordwise and added_tokens_are_tags and not config["model"].get("dropout")


def _lower_initials(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z after whitespace, unless a combining mark (U+0300 and up) might follow."""
    upper_indices = np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1
    lowercased = data.copy()
    lowercased[
        upper_indices[
            ~is_visible(data[upper_indices - 1]) & (data[upper_indices + 1] < 0xCC)
        ]
    ] |= 0x20
    return lowercased


def _punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Mark periods and commas after a letter as split points, so `word.` reuses cached `word`."""
    split_mask = (data == ord(".")) | (data == ord(","))
    split_mask[1:] &= is_ascii_letter(data[:-1])
    return split_mask
