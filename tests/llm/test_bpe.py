"""Test batched BPE merges and the word cache against the tokenizers library."""

import json
import random
import string
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import bpe, queries
from hazeline.llm.arrays import RaggedArray
from hazeline.llm.tokenizer import LibraryEncoder, read_tokenizer
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, pack_ids, generate_random_text, to_ragged

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aAsSJ.,' \n\0̌́é1", "<|endoftext|>", "'ll", "in"]
)
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join)),
    min_size=1,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_like_library(request, tokenizer_dir):
    tokenizer_json = read_tokenizer(tokenizer_dir / request.param)
    reference = Tokenizer.from_str(tokenizer_json)
    codec = bpe.Codec(tokenizer_json)
    cached_encoder = LibraryEncoder(tokenizer_json)

    def assert_matches_reference(texts):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        for encoder in (cached_encoder, codec):
            ids = encoder.encode(to_ragged(texts))
            assert [ids[row].tolist() for row in range(len(ids))] == expected
        decoded = reference.decode_batch(expected, skip_special_tokens=False)
        assert codec.decode(ids).to_pylist() == decoded

    return assert_matches_reference


def test_edge_case_and_long_texts_match_library(assert_like_library):
    assert_like_library(
        [
            *EDGE_CASE_TEXTS,
            generate_random_text(0, 10_000),
            generate_random_text(1, 3000).replace(" ", ""),
        ]
    )


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_arbitrary_texts_match_library(assert_like_library, texts):
    assert_like_library(texts)


@pytest.mark.parametrize("letters", [string.ascii_lowercase, "aeo", "-=*._", "的一是é"])
def test_long_words_with_repeated_characters_match_library(
    assert_like_library, letters
):
    rng = random.Random(0)
    run_lengths = [1] * 12 + [2, 3, 33, 64, 301]
    words = [
        "".join(rng.choice(letters) * rng.choice(run_lengths) for _ in range(size))
        for size in (3, 20, 100, 1500) * 3
    ]
    assert_like_library([*words, " ".join(words)])


def test_merge_pass_count_grows_sublinearly_with_word_length(monkeypatch):
    codec = bpe.Codec(read_tokenizer())
    pass_counts = []
    original_leftmost_pairs = bpe.leftmost_pairs

    def spy_leftmost_pairs(positions):
        pass_counts[-1] += 1
        return original_leftmost_pairs(positions)

    monkeypatch.setattr(bpe, "leftmost_pairs", spy_leftmost_pairs)
    for size in (2000, 100_000):
        pass_counts.append(0)
        codec.encode(
            to_ragged(
                ["".join(random.Random(0).choices(string.ascii_lowercase, k=size))]
            )
        )
    assert pass_counts[1] < 2 * pass_counts[0]


def test_full_cache_does_not_change_results(assert_like_library, monkeypatch):
    monkeypatch.setattr("hazeline.llm.tokenizer.CACHED_WORDS", 20)
    for seed in (0, 1, 0):
        assert_like_library(
            [generate_random_text(seed, 15), generate_random_text(2, 40)]
        )


def test_higher_priority_merge_applies_as_soon_as_its_inputs_exist():
    a, b, ab, aba = range(4)
    merges = bpe.MergeTable(np.array([[ab, a, aba], [a, b, ab]]))
    assert merges.apply(
        RaggedArray.of_lengths(np.array([a, b, a, b]), [4])
    ).values.tolist() == [aba, b]


def test_rejects_unsupported_tokenizer_options():
    spec = json.loads(read_tokenizer())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(spec))


def test_byte_level_round_trip_preserves_text_and_extra_columns(corpus, tokenizer_dir):
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    doc_ids = [None, 1] * (len(EDGE_CASE_TEXTS) // 2)
    decoded_df = bpe.decode(
        bpe.encode(corpus(EDGE_CASE_TEXTS, doc_ids, decoded="mine"), tokenizer_path),
        tokenizer_path,
    )
    expected_df = corpus(
        [text or "" for text in EDGE_CASE_TEXTS], doc_ids, decoded="mine"
    )
    assert collect_sorted_rows(decoded_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )
    assert bpe.round_trip(corpus([], decoded=1)).collect() == []


def test_round_trip_query_hashes_match_library(spark, tiny, tiny_texts, ids_of):
    decode = Tokenizer.from_str(read_tokenizer()).decode
    assert collect_sorted_rows(queries.bpe_round_trip(spark, tiny)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, ids in zip(tiny_texts, map(ids_of, tiny_texts.values()))
        for decoded in [decode(ids, skip_special_tokens=False)]
    ]
