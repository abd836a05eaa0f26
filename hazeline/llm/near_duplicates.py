"""Cluster near-duplicate documents with MinHash LSH, without enumerating all pairs in a cluster.

1. Link documents with identical shingle sets and pass one representative to the next step.
2. Compare each document in an LSH bucket with the bucket's leader (its smallest id). This linear
   step usually finds a spanning set of edges for a near-duplicate cluster of any size.
3. Exhaustively search buckets that still span several components, in tiles of bounded size.
   Compare only documents from different components, and emit only edges that merge two of them.

Comparisons filter on signatures first, then verify every edge against the full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from hazeline.llm.arrays import RaggedArray
from hazeline.llm.batches import Batches, Columns, group_batches_by_key, convert_column
from hazeline.llm.components import connected_components
from hazeline.llm.frames import Store, intermediates, skew_aware_join, materialize
from hazeline.llm.minhash import BAND_MASK, MinHash

BLOCK_SHINGLES = 1 << 20

# Overhead that a document's row and signature add to a block, measured in shingles.
_ROW_WEIGHT = 4096
_EDGE_SCHEMA = "a long, b long"
_TILE_KEY = ["bucket", "low", "high"]


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and `kept` per row.

    A text that is null or has no words matches nothing. Rows that share a doc_id are treated as one
    document with the union of their edges. A row with a null doc_id can't be linked and is kept
    with a null component. `block_shingles` affects only how work is partitioned.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    with intermediates(docs.sparkSession) as store:
        sketches_df = store(
            convert_column(
                texts, "text", partial(_compute_sketches, minhash), sketch_schema
            )
        )
        eligible_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
        agg_exprs = [
            F.min("doc_id").alias("original"),
            first("buckets").alias("buckets"),
        ]
        representatives_df = store(eligible_df.groupBy("digest").agg(*agg_exprs))
        exact_edges = eligible_df.join(representatives_df, "digest").select(
            "doc_id", "original"
        )
        members_df = store(_find_candidate_buckets(representatives_df))

        candidates_df = texts.join(
            members_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        shingles_schema = "n_shingles long, signature binary, shingles binary"
        shingles_df = convert_column(
            candidates_df.distinct(),
            "text",
            partial(_compute_signatures_and_shingles, minhash),
            shingles_schema,
        )
        shingles_df = store(shingles_df)

        roots_df = connected_components(
            exact_edges.union(_find_leader_edges(members_df, shingles_df, minhash)),
            store,
        )
        clusters_df = sketches_df.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        clusters_df = _resolve_component_roots(clusters_df, roots_df)
        if (
            tiles_df := _build_unresolved_tiles(
                members_df, shingles_df, roots_df, block_shingles, store
            )
        ) is not None:
            tile_edges = tiles_df.mapInArrow(
                partial(_search_tiles, minhash), _EDGE_SCHEMA
            )
            clusters_df = _resolve_component_roots(
                clusters_df, connected_components(tile_edges, store)
            )
        is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            clusters_df.select("doc_id", "n_shingles", "component_id", is_canonical)
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each cluster unchanged.

    Ties on doc_id keep the row whose text sorts last. All rows with a null doc_id are kept.
    """
    duplicate_ids_df = (
        near_duplicate_classes(docs, minhash).filter("NOT kept").select("doc_id")
    )
    keyed_df = docs.select("doc_id", struct("*").alias("row"))
    deduplicated_df = (
        keyed_df.filter("doc_id IS NOT NULL")
        .join(duplicate_ids_df, "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(max_by("row", coalesce("row.text", lit(""))).alias("row"))
    )
    return deduplicated_df.unionByName(keyed_df.filter("doc_id IS NULL")).select(
        "row.*"
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> Columns:
    shingles = minhash.shingle_sets(RaggedArray.from_arrow(texts))
    digests = [xxh3_128_digest(shingles[row].tobytes()) for row in range(len(shingles))]
    buckets = minhash.buckets(minhash.signatures(shingles))
    return [shingles.lengths, pa.array(digests), pa.array(list(buckets))]


def _compute_signatures_and_shingles(minhash: MinHash, texts: pa.Array) -> Columns:
    shingles = minhash.shingle_sets(RaggedArray.from_arrow(texts))
    signatures = [signature.tobytes() for signature in minhash.signatures(shingles)]
    return [shingles.lengths, pa.array(signatures), shingles.to_arrow()]


def _unpack_signatures_and_shingles(
    signatures: pa.Array, shingles: pa.Array
) -> tuple[np.ndarray, RaggedArray]:
    signature_matrix = RaggedArray.from_arrow(signatures, np.uint32).values.reshape(
        len(signatures), -1
    )
    return signature_matrix, RaggedArray.from_arrow(shingles, np.uint64)


def _find_candidate_buckets(representatives_df: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with its smallest id as `leader`."""
    members_df = representatives_df.select("original", explode("buckets")).toDF(
        "doc_id", "bucket"
    )
    leaders_df = members_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id")
    )
    candidate_buckets_df = leaders_df.filter(col("leader") < col("max(doc_id)")).select(
        "bucket", "leader"
    )
    return skew_aware_join(members_df, candidate_buckets_df, "bucket")


def _resolve_component_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each `component_id` with its root, if it has one."""
    joined_df = df.join(
        roots_df.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    return joined_df.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_leader_edges(
    members_df: DataFrame, shingles_df: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            signatures, shingles = _unpack_signatures_and_shingles(
                batch["signature"], batch["shingles"]
            )
            leader_signatures, leader_shingles = _unpack_signatures_and_shingles(
                batch["leader_signature"], batch["leader_shingles"]
            )
            candidate_rows = np.flatnonzero(
                minhash.may_match(signatures == leader_signatures)
            )
            is_match = np.array(
                [
                    minhash.matches(shingles[row], leader_shingles[row])
                    for row in candidate_rows
                ],
                bool,
            )
            yield batch.select(["doc_id", "leader"]).take(
                candidate_rows[is_match]
            ).rename_columns(["a", "b"])

    docs = shingles_df.select("doc_id", "signature", "shingles")
    leaders_df = docs.toDF("leader", "leader_signature", "leader_shingles")
    pairs_df = (
        members_df.filter("doc_id != leader").select("doc_id", "leader").distinct()
    )
    return (
        pairs_df.join(docs, "doc_id")
        .join(leaders_df, "leader")
        .mapInArrow(verify_pairs, _EDGE_SCHEMA)
    )


def _build_unresolved_tiles(
    members_df: DataFrame,
    shingles_df: DataFrame,
    roots_df: DataFrame,
    block_shingles: int,
    store: Store,
) -> DataFrame | None:
    """Return the rows of each tile, sorted by tile, or None if no bucket spans several components.

    A bucket's largest component by weight and its remaining (minority) members are hash-partitioned
    into separate blocks. Each tile is a pair of blocks with at least one minority block, so the
    largest component is never compared with itself.
    """
    labelled_df = _resolve_component_roots(
        shingles_df.withColumn("component_id", col("doc_id")), roots_df
    )
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    non_leaders_df = members_df.filter("doc_id != leader").join(
        labelled_df.groupBy("doc_id", "component_id").agg(
            F.sum(weight).alias("weight")
        ),
        "doc_id",
    )
    non_leaders_df = store(
        non_leaders_df.select("bucket", "doc_id", "component_id", "weight")
    )
    unresolved_buckets_df = store(
        non_leaders_df.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component_id", "weight").alias("heaviest"),
            ceil(F.max("weight") / block_shingles).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .filter("stray_blocks > 0")
    )
    if unresolved_buckets_df.isEmpty():
        return None
    is_minority = col("component_id") != col("heaviest")
    doc_hash = xxhash64("doc_id")
    n_minority_blocks = col("stray_blocks")
    n_main_blocks = col("main_blocks")
    block = when(is_minority, pmod(doc_hash, n_minority_blocks)).otherwise(
        n_minority_blocks + pmod(doc_hash, n_main_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_minority, n_minority_blocks + n_main_blocks).otherwise(
            n_minority_blocks
        )
        - 1,
    )
    return (
        non_leaders_df.join(unresolved_buckets_df, "bucket")
        .select("*", block.alias("block"), explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .join(shingles_df, "doc_id")
        .select(*_TILE_KEY, "block", "component_id", "signature", "shingles")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )


def _search_tiles(minhash: MinHash, batches: Batches) -> Batches:
    """Yield edges between components, verifying each pair only in its first shared band."""
    for tile_batches in group_batches_by_key(batches, *_TILE_KEY):
        tile = pa.concat_batches(list(tile_batches))
        bucket, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
        signatures, shingles = _unpack_signatures_and_shingles(
            tile["signature"], tile["shingles"]
        )
        labels = tile["component_id"].to_numpy().copy()
        edges = []
        n_low_rows = int(np.count_nonzero(tile["block"].to_numpy() == low))
        for row in range(n_low_rows):
            start = row + 1 if low == high else n_low_rows
            other_rows = start + np.flatnonzero(labels[start:] != labels[row])
            hash_matches = signatures[other_rows] == signatures[row]
            is_candidate = minhash.may_match(hash_matches)
            is_first_band = (
                minhash.first_shared_band(hash_matches[is_candidate])
                == bucket & BAND_MASK
            )
            for other in other_rows[is_candidate][is_first_band]:
                if labels[other] != labels[row] and minhash.matches(
                    shingles[row], shingles[other]
                ):
                    edges.append((labels[row], labels[other]))
                    labels[labels == labels[other]] = labels[row]
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])
