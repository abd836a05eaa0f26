"""Helpers for intermediate tables that tolerate executor loss, skew-aware joins and sampling."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from hazeline.session import new_scratch_path, get_shared_folder
from hazeline.sources.files import Location, ScratchFolder

Store = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Shuffle files aren't reused once the table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are off-heap in both the JVM and Python, and are sliced much smaller anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Otherwise AQE leaves a hot key unsplit to avoid an extra shuffle for a downstream aggregate.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SAMPLE_HASH_RANGE = 1 << 40


def write_table(rows: DataFrame, path: str) -> None:
    """Write a new Parquet table with settings that limit executor disk and memory usage."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _WRITE_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write rows to shared storage and reload them. Unlike a checkpoint, allows column pruning."""
    spark = rows.sparkSession
    path = (folder / uuid.uuid4().hex).path if folder else new_scratch_path(spark)
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Store]:
    """Yield a `materialize` function whose tables are deleted when the context exits."""
    folder = ScratchFolder(Location(spark, get_shared_folder(spark)))
    try:
        yield partial(materialize, folder=folder)
    finally:
        folder.discard()


def skew_aware_join(
    rows: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per join key, allowing Spark to split hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by the join key and would not be shuffled, so a rebalance hint forces it.
    """
    return rows.join(agg_df.hint("rebalance"), key, how)


def bounded_sample(
    rows: DataFrame, max_rows: int, hash_col: Column, total_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` rows, taking the smallest `hash_col` hashes.

    A pre-filter leaves only slightly more than `max_rows` rows, so the final top-k task stays the
    same size for any input. The sample is independent of partitioning.
    """
    sample_key = pmod(hash_col, lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(total_rows, 1))
    return (
        rows.filter(sample_key < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_key)
        .limit(max_rows)
    )
