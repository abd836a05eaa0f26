"""Text quality filters based on repetition within a document.

Words are delimited by ASCII whitespace and compared exactly. Character counts include only the
code points inside words, so whitespace does not affect them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from hazeline.llm.arrays import RaggedArray, runs, splitmix64, sort_with_order
from hazeline.llm.batches import add_text_features
from hazeline.llm.words import is_visible, split_words

# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
# Maximum fraction of characters covered by duplicate n-grams, for each n.
# All occurrences count, so a text made of the same passage twice has 100% coverage.
NGRAM_COVERAGE = {5: 0.5, 7: 0.45, 10: 0.4}

_SHORT_NGRAM = 3
_ROLLING_HASH_BASE = np.uint64(0x100000001B3)
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. All thresholds are inclusive."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_COVERAGE.copy)
    max_dup_line_coverage: float = 0.3
    max_symbols_per_word: float = 0.25


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags for each text.

    n_words, word_chars, n_symbols    counts of words, their characters, and `SYMBOLS` characters
    n_dup_lines, dup_line_chars       non-blank duplicates of an earlier line, and their characters
    n_repeat_words                    words in trigrams that occur more than once
    dup_Ngram_chars                   characters in word N-grams that occur more than once
    base_failed                       too few words, or too many repeated words
    kept                              meets every threshold

    Rows are evaluated independently, so duplicate rows get the same result. An empty or null text
    has 0 for every metric and fails the minimum word count.
    """
    ngram_limits = {
        f"dup_{n}gram_chars": limit for n, limit in rules.max_ngram_coverage.items()
    }
    metrics_schema = ", ".join(
        f"{name} long" for name in [*_COUNT_COLUMNS, *ngram_limits]
    )
    metrics = add_text_features(
        docs,
        partial(_compute_text_metrics, sizes=[*rules.max_ngram_coverage]),
        metrics_schema,
    )

    n_words = col("n_words")
    scaled_repeats = 100 * col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        scaled_repeats > rules.max_repeat_word_percent * n_words
    )
    limits = ngram_limits | {"dup_line_chars": rules.max_dup_line_coverage}
    violations = [
        col(name) > limit * col("word_chars") for name, limit in limits.items()
    ]
    violations += [base_failed, col("n_symbols") > rules.max_symbols_per_word * n_words]
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~reduce(or_, violations)}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their columns unchanged."""
    rows = docs.select("text", struct("*").alias("row"))
    return assess_quality(rows, rules).filter("kept").select("row.*")


def _compute_text_metrics(texts: RaggedArray, sizes: list[int]) -> list[np.ndarray]:
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_ids = words.texts
    char_counts = _count_visible_chars(vocabulary)[word_ids.values]
    symbol_counts = vocabulary.sums(np.isin(vocabulary.values, list(SYMBOLS)))[
        word_ids.values
    ]
    coverage_masks = dict(_repeat_coverage(word_ids, {_SHORT_NGRAM, *sizes}))
    return [
        word_ids.lengths,
        word_ids.sums(char_counts),
        word_ids.sums(symbol_counts),
        *_count_duplicate_lines(texts),
        word_ids.sums(coverage_masks[_SHORT_NGRAM]),
        *[word_ids.sums(char_counts * coverage_masks[size]) for size in sizes],
    ]


def _repeat_coverage(
    word_ids: RaggedArray, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with a mask of the words in n-grams that repeat within their text.

    Each n-gram's 64-bit rolling hash is extended by one word to get the next size. Unique n-grams
    are pruned, since a longer n-gram can repeat only if its prefix does.
    """
    row_idx = word_ids.owners()
    tokens = splitmix64(row_idx << 32 | word_ids.values)
    ends = word_ids.offsets[1:][row_idx]
    starts = np.arange(len(tokens))
    hashes = np.zeros(len(tokens), np.uint64)
    for size in range(1, max(sizes) + 1):
        in_bounds = starts + size <= ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + tokens[starts + size - 1]
        if size in sizes:
            hashes, order = sort_with_order(hashes)
            counts = runs(hashes)[1]
            is_repeated = np.repeat(counts > 1, counts)
            starts = starts[order[is_repeated]]
            hashes = hashes[is_repeated]
            is_covered = np.zeros(len(tokens), bool)
            for offset in range(size):
                is_covered[starts + offset] = True
            yield size, is_covered


def _count_duplicate_lines(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count non-blank duplicates of an earlier line, and their characters, for each text."""
    split_lines = pc.split_pattern(texts.to_arrow(), b"\n")
    encoded = split_lines.flatten().dictionary_encode()
    line_ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), split_lines.value_lengths().to_numpy()
    )
    char_counts = _count_visible_chars(RaggedArray.from_arrow(encoded.dictionary))[
        line_ids.values
    ]
    _, first_occurrences = np.unique(
        line_ids.owners() << 32 | line_ids.values, return_index=True
    )
    char_counts[first_occurrences] = 0
    return line_ids.sums(char_counts > 0), line_ids.sums(char_counts)


def _count_visible_chars(rows: RaggedArray) -> np.ndarray:
    is_continuation_byte = rows.values & 0xC0 == 0x80
    return rows.sums(is_visible(rows.values) & ~is_continuation_byte)
