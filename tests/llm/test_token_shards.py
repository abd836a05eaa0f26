"""Test Re-Pair grammar compression and token shard storage."""

from itertools import accumulate
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.grammar import compress
from hazeline.llm.token_shards import (
    read_documents,
    read_range,
    read_shards,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, pack_ids, generate_random_text, unpack_ids


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=300), st.integers(-5, 300), st.integers(0, 300)
)
def test_grammar_extract_matches_input_slice(ids, start, stop):
    grammar = compress(np.array(ids * 3, np.uint32), min_uses=2, min_gain=0)
    assert grammar.extract().tolist() == ids * 3
    assert grammar.extract(start, stop).tolist() == (ids * 3)[max(start, 0) : stop]


def test_nested_rules_compress_repetitive_input():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    for ids in (np.tile(passage, 200), np.zeros(100_000, int)):
        grammar = compress(ids)
        assert len(grammar.symbols) + 3 * len(grammar.left) < len(ids) / 40
        assert grammar.lengths.max() > 500
        assert (grammar.extract() == ids).all()


def test_edge_case_documents_round_trip_in_id_order_with_offsets(
    spark, corpus, ids_of, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(0, 60_000), "last"]
    shard_dir = str(tmp_path / "shards")
    docs = corpus(texts[::-1], range(len(texts))[::-1], part="clash", tie=1)
    write_shards(docs, shard_dir, 2, shard_bytes=50)
    expected = [[*ids_of(text), 2] for text in texts]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert read_shards(spark, shard_dir).count() > 4
    assert collect_sorted_rows(read_documents(spark, shard_dir)) == [
        (doc_id, start, len(ids), pack_ids(ids))
        for doc_id, (start, ids) in enumerate(zip(start_offsets, expected))
    ]
    chunks = collect_sorted_rows(read_range(spark, shard_dir, 20, 9000))
    assert unpack_ids(b"".join(ids for _, ids in chunks)) == sum(expected, [])[20:9000]


def test_writes_all_rows_with_null_or_duplicate_ids(spark, corpus, tmp_path):
    write_shards(corpus(["a", "a", "a"], [7, None, 7]), str(tmp_path / "shards"), 2)
    stored = read_documents(spark, str(tmp_path / "shards"))
    assert collect_sorted_rows(stored, "start", "doc_id") == [(0, None), (2, 7), (4, 7)]


def test_empty_corpus_round_trips(spark, corpus, tmp_path):
    write_shards(corpus([]), str(tmp_path / "shards"), 2)
    assert read_documents(spark, str(tmp_path / "shards")).isEmpty()


def test_token_offsets_are_contiguous_across_partitions(
    spark, spark_conf, tiny, tiny_texts, ids_of
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id, text in tiny_texts.items():
        ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(ids), crc32(pack_ids(ids))))
        start += len(ids)
    assert collect_sorted_rows(queries.grammar_token_shards(spark, tiny)) == expected
