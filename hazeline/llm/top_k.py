"""Exact top-k maximum inner product search over integer vectors.

Based on Li et al., "FEXIPRO" (2017). Vectors are scanned in descending norm order, so a query stops
once the product of norms falls below its k-th best score. They are also rotated onto their
singular vectors: the leading coordinates give a partial sum, and Cauchy-Schwarz bounds the rest.
Floating-point bounds are used only for pruning. Candidates are scored with integer arithmetic.

Spark partitions the vectors into bands by norm and the queries into blocks. All blocks search the
highest-norm band first. A query is then routed only to the bands that could improve its top k,
and each band is replicated once per block of its remaining queries.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from hazeline.llm.arrays import concat_ranges, runs
from hazeline.llm.batches import Batches, group_batches_by_key
from hazeline.llm.frames import intermediates, materialize

BAND_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 11
MAX_BANDS = 4096

_LARGEST = np.iinfo(np.int64).max
_LEADING_ENERGY = 0.8
_ROUNDING = 1e-9
_VECTORS_AT_ONCE, _PAIRS_AT_ONCE = 256, 1 << 12
_MATCH = "query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    band_vectors: int = BAND_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded, and
    scores are clamped to the 64-bit range. Rows with a null id, vector or component are dropped.
    Duplicate vectors match separately, while queries are deduplicated by id, keeping the greatest
    vector. `band_vectors` and `block_queries` affect only partitioning, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with intermediates(vectors.sparkSession) as store:
        unique_queries = (
            _prepare_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max(struct("vector", "norm")).alias("v"))
        )
        unique_queries, valid_vectors = store(
            unique_queries.select("vec_id", "v.*")
        ), _prepare_vectors(vectors)
        n_vectors, width = valid_vectors.agg(count("*"), F.max(size("vector"))).first()
        n_bands = min(max(math.ceil(n_vectors / band_vectors), 1), MAX_BANDS)
        partitioned = valid_vectors.repartitionByRange(n_bands, desc("norm"), "vec_id")
        banded = store(partitioned.withColumn("band", spark_partition_id()))
        max_norms = dict(banded.groupBy("band").max("norm").collect())

        rotation = _Rotation.of(banded, max(width or 1, 1))
        search = partial(
            _search_bands, k=k, rotation=rotation, block_queries=block_queries
        )
        initial_queries = unique_queries.withColumns(
            {"band": lit(0), "floor": lit(-math.inf)}
        )
        initial_matches = store(search(initial_queries, banded.filter("band = 0")))

        thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score").cast("double")).alias("floor")
        )
        remaining_queries = (
            unique_queries.join(thresholds, "vec_id", "left")
            .fillna({"floor": -math.inf})
            .select(
                "*",
                posexplode(_band_lookup_array(max_norms, np.float64)).alias(
                    "band", "longest"
                ),
            )
            .filter(f"band > 0 AND norm * longest * (1 + {_ROUNDING}) >= floor")
        )
        matches = initial_matches.union(
            search(remaining_queries.drop("longest"), banded.filter("band > 0"))
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = matches.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.filter(col("rank") <= k))


@dataclass(frozen=True)
class _Rotation:
    """Right singular vectors as columns, and the number needed to capture most of the energy."""

    axes: np.ndarray
    leading: int

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> "_Rotation":
        """Fit the rotation from the Gram matrix. Only the aggregated matrix is collected."""

        def compute_partial_gram(batches: Batches) -> Batches:
            gram = np.zeros((width, width))
            for batch in batches:
                rows = _to_matrix(batch["vector"], width).astype(np.float64)
                gram += rows.T @ rows
            flat_indices = np.flatnonzero(np.tril(gram))
            yield pa.record_batch(
                {"cell": flat_indices, "value": gram.flat[flat_indices]}
            )

        partial_grams = vectors.select("vector").mapInArrow(
            compute_partial_gram, "cell long, value double"
        )
        flat_indices, values = (
            partial_grams.groupBy("cell").sum("value").toArrow().columns
        )
        gram = np.zeros((width, width))
        gram.flat[flat_indices.to_numpy()] = values.to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        cum_energy = np.cumsum(eigenvalues[::-1])
        return cls(
            eigenvectors[:, ::-1].copy(),
            int(np.argmax(cum_energy >= _LEADING_ENERGY * cum_energy[-1])) + 1,
        )

    def sketch(self, rows: np.ndarray) -> np.ndarray:
        """Return low-dimensional sketches whose inner products upper-bound those of `rows`.

        Each holds the leading coordinates, the residual norm and a margin for rounding error.
        """
        rotated = rows.astype(np.float64) @ self.axes
        residual_norms, norms = (
            np.linalg.norm(part, axis=1)
            for part in (rotated[:, self.leading :], rotated)
        )
        return np.column_stack(
            [rotated[:, : self.leading], residual_norms, math.sqrt(_ROUNDING) * norms]
        )


class _TopKAccumulator:
    """Tracks the current top-k matches and score threshold for each query in a block."""

    def __init__(self, queries: pa.RecordBatch, k: int, rotation: _Rotation) -> None:
        self._k, self._rotation = k, rotation
        self._ids = queries["vec_id"].to_numpy()
        self._norms = queries["norm"].to_numpy()
        self._floors = queries["floor"].to_numpy().copy()
        self._queries = _to_matrix(queries["vector"], len(rotation.axes))
        self._sketches = rotation.sketch(self._queries)
        self._best = np.empty((3, 0), np.int64)

    def offer(self, batch: pa.RecordBatch) -> bool:
        """Process vectors in descending norm order. Return False once no later one can qualify."""
        norm_bounds = self._norms * batch["norm"][0].as_py() * (1 + _ROUNDING)
        active = np.flatnonzero(norm_bounds >= self._floors)
        if not len(active):
            return False
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["vector"], self._queries.shape[1])
        sketch_bounds = self._sketches[active] @ self._rotation.sketch(vectors).T
        rows, columns = np.nonzero(sketch_bounds >= self._floors[active, None])
        candidates = [self._best]
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            query_idx = active[rows[chunk]]
            vector_idx = columns[chunk]
            scores = _inner_products(
                self._queries[query_idx], vectors[vector_idx], norm_bounds.max()
            )
            mask = (scores >= self._floors[query_idx]) & (
                self._ids[query_idx] != ids[vector_idx]
            )
            candidates.append(
                np.stack([query_idx[mask], ids[vector_idx[mask]], scores[mask]])
            )
        self._keep_best(np.concatenate(candidates, axis=1))
        return True

    def matches(self) -> pa.RecordBatch:
        """Return up to `k` matches per query."""
        query_idx, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _keep_best(self, candidates: np.ndarray) -> None:
        query_idx, ids, scores = candidates
        candidates = candidates[:, np.lexsort((ids, -scores, query_idx))]
        ranks = concat_ranges(1, runs(candidates[0])[1])
        self._best = candidates[:, ranks <= self._k]
        query_idx, _, scores = candidates[:, ranks == self._k]
        self._floors[query_idx] = scores


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.withColumn("norm", norm).dropna(subset=["vec_id", "norm"])


def _search_bands(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rotation: _Rotation,
    block_queries: int,
) -> DataFrame:
    """Find each query's top `k` in its band. A task buffers one block and streams the band."""

    def search_tiles(batches: Batches) -> Batches:
        for tile in group_batches_by_key(batches, "band", "block"):
            yield from _search_tile(tile, k, rotation)

    return (
        _deal_tiles(queries, vectors, block_queries)
        .repartition("band", "block")
        .sortWithinPartitions("band", "block", desc("is_query"), desc("norm"), "vec_id")
        .mapInArrow(search_tiles, _MATCH)
    )


def _deal_tiles(
    queries: DataFrame, vectors: DataFrame, block_queries: int
) -> DataFrame:
    """Hash each band's queries into blocks and replicate its vectors once per block.

    Bands without queries are dropped.
    """
    block_counts = (
        queries.groupBy("band").agg(ceil(count("*") / block_queries)).collect()
    )
    n_blocks = get(_band_lookup_array(dict(block_counts), np.int32), "band")
    assigned_queries = queries.withColumn("block", pmod(F.hash("vec_id"), n_blocks))
    active_vectors = vectors.filter(
        col("band").isin([band for band, _ in block_counts])
    )
    replicated_vectors = active_vectors.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    rows = assigned_queries.unionByName(replicated_vectors, allowMissingColumns=True)
    return rows.withColumn("is_query", isnotnull("floor"))


def _band_lookup_array(values: dict[int, float], dtype: DTypeLike) -> Column:
    """Build an array literal indexed by band, defaulting to 0, with at most `MAX_BANDS` entries."""
    return lit(
        np.array([values.get(band, 0) for band in range(max([0, *values]) + 1)], dtype)
    )


def _search_tile(tile: Batches, k: int, rotation: _Rotation) -> Batches:
    groups = group_batches_by_key(tile, "is_query")
    queries = [batch for batch in next(groups) if batch["is_query"][0].as_py()]
    if queries:
        accumulator = _TopKAccumulator(pa.concat_batches(queries), k, rotation)
        chunks = (
            batch.slice(start, _VECTORS_AT_ONCE)
            for batch in next(groups, [])
            for start in range(0, len(batch), _VECTORS_AT_ONCE)
        )
        for chunk in chunks:
            if not accumulator.offer(chunk):
                break
        yield accumulator.matches()


def _inner_products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute row-wise inner products, clamped to the 64-bit range.

    Integer sums wrap around, so a result that fits is exact even if intermediate terms overflow.
    """
    scores = np.einsum("ij,ij->i", left, right)
    if bound >= _LARGEST:
        estimates = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        scores[estimates >= _LARGEST], scores[estimates <= -_LARGEST] = (
            _LARGEST,
            -_LARGEST,
        )
    return scores


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to `width`.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows[:, :width]
