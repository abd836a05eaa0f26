"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from hazeline.llm import queries
from hazeline.llm.components import connected_components
from hazeline.llm.minhash import MinHash
from hazeline.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from hazeline.llm.queries_sql import MINHASH_NEAR_DUPLICATES
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, to_ragged

BIGRAM_MINHASH = MinHash(shingle_words=2)


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [set(zip(row, row[1:])) or set(row) for row in words]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    labels = label_connected_components(len(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_connected_components_on_path_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[rng.choices(range(60, 200), k=2) for _ in range(90)],
    ]
    edges_df = spark.createDataFrame(
        [*edges, (3, 3), (5, None), edges[0]], "x long, y long"
    )
    expected = [
        (n, root)
        for n, root in enumerate(label_connected_components(200, edges))
        if n != root
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_minhash_signatures_estimate_jaccard_similarity():
    words = generate_random_text(0, 1201).split()
    shingles = BIGRAM_MINHASH.shingle_sets(
        to_ragged([" ".join(words[:901]), " ".join(words[300:])])
    )
    first, second = BIGRAM_MINHASH.signatures(shingles)
    assert (first == second).mean() == pytest.approx(0.5, abs=0.1)


def test_large_buckets_near_similarity_threshold_match_brute_force(corpus):
    """Most documents don't match their bucket's leader, so the tiled comparison finds their edges."""
    rng, texts = random.Random(1), []
    for seed in range(150):
        words = generate_random_text(0, 100).split()
        for index in rng.sample(range(0, 100, 5), 7):
            words[index] = f"other{index}{seed % 2}"
        texts.append(" ".join(words))
    expected = brute_force_clusters(texts)
    assert 1 < sum(is_canonical for *_, is_canonical in expected) < 140
    assert (
        collect_sorted_rows(
            near_duplicate_classes(corpus(texts), BIGRAM_MINHASH, block_shingles=60_000)
        )
        == expected
    )


def test_clustering_handles_edge_cases_and_threshold_boundary(corpus):
    words = generate_random_text(1, 102).split()
    long_text = generate_random_text(2, 60_000)
    at_threshold = [" ".join(words[:101]), " ".join(words[:81])]
    below_threshold = [" ".join(words[::-1]), " ".join(words[::-1][:81])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "x x",
        *at_threshold,
        *below_threshold,
        long_text,
        f"{long_text} more",
    ]
    docs = corpus(texts, n_shingles="clash", component_id="clash")
    assert collect_sorted_rows(
        near_duplicate_classes(docs, BIGRAM_MINHASH)
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(corpus):
    text = generate_random_text(0, 200)
    other = generate_random_text(1, 200)
    texts = [f"{text} more", text, text, other, other, None, None]
    docs = corpus(texts, [9, 4, 4, None, 5, 6, 7], kept="mine", row="mine")
    expected = corpus(
        [text, other, other, None, None], [4, None, 5, 6, 7], kept="mine", row="mine"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)
    assert drop_near_duplicates(corpus([])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, MINHASH_NEAR_DUPLICATES)
    assert_same_rows(queries.minhash_near_duplicates(spark, sample), expected)
