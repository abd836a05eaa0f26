"""Test pruned top-k inner-product search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries, top_k
from hazeline.llm.queries_sql import INNER_PRODUCT_TOP_K
from hazeline.llm.top_k import top_inner_products
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def frame(spark):
    def make_vectors_df(rows):
        rows_with_norm = [(vec_id, vector, "clash") for vec_id, vector in rows]
        return spark.createDataFrame(
            rows_with_norm, "vec_id long, vector array<long>, norm string"
        )

    return make_vectors_df


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("scale", [1, 10**6])
def test_pruned_search_matches_brute_force_across_bands_blocks_and_ties(frame, scale):
    rng = np.random.default_rng(0)
    correlated = (
        rng.normal(size=(1500, 8)) * 0.6 ** np.arange(8) @ rng.normal(size=(8, 8))
    )
    vectors = (correlated * rng.lognormal(size=(1500, 1)) * scale).astype(int)
    vectors[::3], vectors[1::100] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    actual = top_inner_products(
        frame(rows[1::20]), frame(rows), 5, 600, block_queries=30
    )
    assert collect_sorted_rows(actual) == list(brute_force_top_k(rows[1::20], rows, 5))


def test_low_norm_bands_are_pruned_before_shuffle(frame, monkeypatch):
    rows = [(n, [1000 + n, 1000] if n < 50 else [n % 7, 1]) for n in range(1000)]
    original_deal_tiles = top_k._deal_tiles
    shuffled_counts = []

    def spy_deal_tiles(*args):
        tiles = original_deal_tiles(*args)
        shuffled_counts.append(tiles.filter("NOT is_query").count())
        return tiles

    monkeypatch.setattr(top_k, "_deal_tiles", spy_deal_tiles)
    actual = top_inner_products(frame(rows[::50]), frame(rows), 5, 100, block_queries=5)
    assert collect_sorted_rows(actual) == list(brute_force_top_k(rows[::50], rows, 5))
    assert shuffled_counts[0] > 0 and shuffled_counts[1] == 0


def test_pads_short_vectors_and_drops_invalid_rows(frame):
    valid_rows = [
        (0, [1, 2]),
        (1, [-3]),
        (2, []),
        (3, [0, -1, 9]),
        (3, [0, -1, 9]),
        (6, [2**62, 1]),
    ]
    invalid_rows = [(4, None), (5, [1, None]), (None, [1, 1])]
    query_rows = [(0, [1, 2]), (9, [0, 0, 1, 7])]
    actual = top_inner_products(
        frame([*query_rows, (0, [1]), *invalid_rows]),
        frame(valid_rows + invalid_rows),
        9,
    )
    assert collect_sorted_rows(actual) == list(
        brute_force_top_k(query_rows, valid_rows, 9)
    )


def test_empty_queries_or_candidates_produce_no_matches(frame):
    assert top_inner_products(frame([(0, [1])]), frame([]), 5).isEmpty()
    assert top_inner_products(frame([]), frame([(0, [1])]), 5).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, INNER_PRODUCT_TOP_K)
    assert_same_rows(queries.inner_product_top_k(spark, sample), expected)


def test_query_floors_components_and_skips_non_finite_vectors(spark, tmp_path):
    vectors = [
        [1, -0.001],
        [0.5, 2],
        [np.nan, 1],
        [np.inf, 1],
        [None, 1],
        None,
        [3e38, 1],
    ]
    table = pa.table(
        {"vec_id": range(7), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    actual = queries.inner_product_top_k(spark, str(tmp_path))
    assert collect_sorted_rows(actual) == [
        (0, 1, 6, 2**63 - 1),
        (0, 2, 1, 256 * 128 - 512),
    ]
