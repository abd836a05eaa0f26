"""Test suffix sorting and repeated substring detection against brute-force implementations."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries, repeats
from hazeline.llm.prefix_free import PrefixFreeParser
from hazeline.llm.repeats import find_repeats, remove_repeats
from hazeline.llm.words import hash_words
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, to_ragged


def brute_force_repeated_spans(texts, length):
    """Yield each text's repeated byte spans and the bytes remaining after their removal."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[offset : offset + length] for offset in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for row in windows for window in row)
    for data, row in zip(encoded, windows):
        repeat_mask = bytearray(len(data))
        for offset in (
            offset for offset, window in enumerate(row) if window_counts[window] > 1
        ):
            repeat_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def brute_force_repeated_passages(texts, length):
    """Yield each text's word spans that are covered by repeated n-grams."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [row[offset : offset + length] for offset in range(len(row) - length + 1)]
        for row in tokenized
    ]
    window_counts = Counter(window for row in windows for window in row)
    for words, row in zip(tokenized, windows):
        repeat_mask = bytearray(len(words))
        for offset in (
            offset for offset, window in enumerate(row) if window_counts[window] > 1
        ):
            repeat_mask[offset : offset + length] = b"\1" * length
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=60), min_size=1),
    st.sampled_from([1, 2, 4]),
)
def test_prefix_free_parser_sorts_suffixes_lexicographically(texts, width):
    data = to_ragged(texts * 2)
    parser = PrefixFreeParser(width, period=3)
    suffixes = [text[offset:] for text in texts * 2 for offset in range(len(text))]
    order = parser.sort_suffixes(
        data, parser.hashes(data.values), np.arange(len(suffixes))
    )
    assert [suffixes[index] for index in order] == sorted(suffixes)


def test_word_hashes_are_equal_iff_words_are_equal():
    variants = [
        f"{'a' * i}{char}{'a' * j}"
        for i in range(20)
        for j in range(20)
        for char in "ab\0"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        " ".join(variants),
        "\t\n".join(reversed(variants)),
    ]
    tokenized = [(text or "").encode().split() for text in texts]
    hashed = hash_words(to_ragged(texts))
    assert hashed.lengths.tolist() == list(map(len, tokenized))
    words = [word for row in tokenized for word in row]
    hashes = hashed.values.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize(
    ("length", "crowded"), [(400, 512), (400, 3), (40, 512), (5, 512)]
)
def test_repeated_spans_match_brute_force(corpus, length, crowded):
    rng = random.Random(length)
    passage = generate_random_text(0, 400)
    overlapping_texts = [
        f"{generate_random_text(seed, 90)}{passage[offset : offset + rng.randrange(2 * length)]}{generate_random_text(-seed - 999, 30)}"
        for seed, offset in enumerate(rng.choices(range(0, 900, 100), k=60), 1)
    ]
    periodic_texts = [
        "z" * length,
        "y" * (length + 1),
        "xyz" * length,
        f"{generate_random_text(77, 9)} " * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *periodic_texts,
        f"{generate_random_text(88, 200)} {generate_random_text(88, 100)}",
    ]
    actual = find_repeats(corpus(texts, spans="clash", name="clash"), length, crowded)
    rows = [
        (list(map(tuple, r.spans)), r.remainder)
        for r in actual.orderBy("doc_id").collect()
    ]
    assert rows == list(brute_force_repeated_spans(texts, length))


@pytest.mark.parametrize(("length", "crowded"), [(51, 512), (51, 3), (3, 512)])
def test_repeated_passages_match_brute_force(corpus, length, crowded):
    rng = random.Random(length)
    passage = generate_random_text(0, 300).split()
    overlapping_texts = [
        rng.choice([" ", "\n", " \t"]).join(
            [
                generate_random_text(seed, 90),
                *passage[offset : offset + rng.randrange(2 * length)],
                generate_random_text(seed + 999, 30),
            ]
        )
        for seed, offset in enumerate(rng.choices(range(0, 200, 20), k=60), 1)
    ]
    periodic_texts = [
        "z " * length,
        "y " * (length + 1),
        "u v w " * length,
        f"{generate_random_text(77, 9)} " * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *periodic_texts,
        f"{generate_random_text(88, 200)} {generate_random_text(88, 100)}",
    ]
    docs = corpus(texts, passages="clash")
    actual = find_repeats(docs, crowded_segments=crowded, passage_words=length)
    rows = [
        list(map(tuple, row.passages)) for row in actual.orderBy("doc_id").collect()
    ]
    assert rows == list(brute_force_repeated_passages(texts, length))


def test_skewed_anchors_expand_to_few_window_rows(corpus, monkeypatch):
    window_counts = []
    original_count_windows = repeats._count_windows

    def spy_count_windows(df, window):
        window_counts.extend(
            len(row.content) - window.length + 1 for row in df.collect()
        )
        return original_count_windows(df, window)

    monkeypatch.setattr(repeats, "_count_windows", spy_count_windows)
    # Every phrase occurs more than once, so prefiltering cannot prune any of these windows.
    texts = [
        f"{generate_random_text(prefix_seed, 60)} {shared_text} {generate_random_text(suffix_seed, 60)}"
        for shared_text in (
            generate_random_text(0, 25),
            generate_random_text(1, 70),
            "to and fro " * 90,
            "=" * 700,
        )
        for prefix_seed in range(10, 14)
        for suffix_seed in range(20, 24)
    ]
    actual = find_repeats(corpus(texts), crowded_segments=3)
    rows = [
        (list(map(tuple, r.spans)), r.remainder)
        for r in actual.orderBy("doc_id").collect()
    ]
    assert rows == list(brute_force_repeated_spans(texts, 400))
    assert 0 < sum(window_counts) < sum(map(len, texts)) / 50


@pytest.mark.parametrize("length", [2, 9, 40])
def test_skewed_periodic_text_preserves_non_periodic_bytes(corpus, length):
    rng = random.Random(length)
    texts = [
        f"{pattern * rng.randrange(2 * length)}{chr(code_point)}{pattern * rng.randrange(2 * length)}"
        for code_point, pattern in enumerate(
            ["a", "ab", "aab", "a" * 20 + "b", "abcdefg"] * 12, 33
        )
    ]
    texts += [text[rng.randrange(len(text)) :] for text in texts[::3]]
    actual = find_repeats(corpus(texts), length, crowded_segments=2)
    rows = [
        (list(map(tuple, r.spans)), r.remainder)
        for r in actual.orderBy("doc_id").collect()
    ]
    assert rows == list(brute_force_repeated_spans(texts, length))


def test_passage_detection_handles_duplicate_ids_and_partitions_without_words(corpus):
    duplicate_text = generate_random_text(0, 51)
    docs = corpus(
        [duplicate_text, duplicate_text, generate_random_text(1, 60), duplicate_text],
        [1, 1, 1, None],
    )
    actual = find_repeats(docs.union(corpus([" " * 500], [2])), passage_words=51)
    assert Counter(
        (row.doc_id, *map(tuple, row.passages)) for row in actual.collect()
    ) == Counter([(1, (0, 51)), (1, (0, 51)), (1,), (None, (0, 51)), (2,)])


def test_ignores_repeats_below_min_length_or_split_across_documents(corpus):
    text = generate_random_text(0, 200).encode("ascii", "ignore").decode()
    texts = [text, text[:399], text[399:798], text[-400:]]
    actual = find_repeats(corpus(texts)).orderBy("doc_id").collect()
    assert [row.remainder.decode() for row in actual] == [text[:-400], *texts[1:3], ""]


def test_removal_respects_utf8_boundaries_and_preserves_other_rows(corpus):
    passage = generate_random_text(0, 80)
    duplicate_text = generate_random_text(1, 80)
    long_text = generate_random_text(2, 100_000)
    texts = [
        f"aé{passage}é.",
        f"bѩ{passage}è!",
        duplicate_text,
        duplicate_text,
        long_text,
        None,
        " ",
        " ",
    ]
    docs = corpus(texts, [None, None, 1, 1, 1, 2, 3, 3], row="mine", cut="mine")
    expected_texts = ["a.", "b!", long_text, None, " ", " "]
    expected = corpus(expected_texts, [None, None, 1, 2, 3, 3], row="mine", cut="mine")
    assert_same_rows(remove_repeats(docs), expected)
    assert remove_repeats(corpus([])).isEmpty()


def test_query_matches_brute_force(spark, tiny, tiny_texts):
    span_results = brute_force_repeated_spans(tiny_texts.values(), 400)
    passages = brute_force_repeated_passages(tiny_texts.values(), 51)
    word_counts = [
        sum(stop - start for start, stop in word_spans) for word_spans in passages
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, tiny)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remainder),
            len(spans),
            sha256(remainder).hexdigest(),
            n_words,
        )
        for (doc_id, text), (spans, remainder), n_words in zip(
            tiny_texts.items(), span_results, word_counts
        )
        for n_bytes in [len(text.encode())]
    ]


def test_query_reports_repeated_passages_over_50_words_but_under_400_bytes(
    spark, corpus, tmp_path
):
    above_threshold = " ".join(f"a{n}" for n in range(51))
    at_threshold = " ".join(f"b{n}" for n in range(50))
    passages = [above_threshold, above_threshold, at_threshold, at_threshold, ""]
    texts = [
        f"{generate_random_text(n, 80)} {passage} {generate_random_text(n + 9, 80)}"
        for n, passage in enumerate(passages)
    ]
    corpus([*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_substrings(spark, str(tmp_path))
    assert collect_sorted_rows(actual, "doc_id", "n_removed", "n_passage_words") == [
        (doc_id, 0, n_words) for doc_id, n_words in enumerate([51, 51, 0, 0, 0, 0])
    ]
