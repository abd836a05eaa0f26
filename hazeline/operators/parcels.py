"""Shuffle stored rows as compressed columnar blocks.

Readings take three to four times as much space in a row-based shuffle as in their files. Rows that
only need to reach their writer task are therefore serialized into small Parquet blocks, held in
the `parcel` column.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Batches = Iterator[pa.RecordBatch]
# Maps each row of a table to its target partition ID.
Partitioner = Callable[[pa.Table], np.ndarray]

_PACKED_AT_ONCE = 1 << 17
_PACKED_FROM_ROWS = 1 << 18
_ROWS_PER_RANGE = 1 << 20
_SAMPLES_PER_RANGE = 100


def upsert_partitions(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], parts: int
) -> DataFrame:
    """Upsert `updates` into `stored`, matching rows on `part` and `key`.

    Both inputs must have the same columns. `part` is the zero-based output partition ID.
    Each task holds only one block and its partition's update keys in memory.
    """
    old, new = (
        _serialize_partitions(df.select(stored.columns), _get_partition_ids)
        for df in (stored, updates)
    )
    blocks = new.withColumn("is_old", lit(False)).union(
        old.withColumn("is_old", lit(True))
    )
    updates_first = blocks.repartitionById(parts, "part").sortWithinPartitions(
        "part", "is_old"
    )
    return updates_first.mapInArrow(
        partial(_upsert_batches, key=list(key)), stored.schema.toNullable()
    )


def range_partition_sorted(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Partition like `repartitionByRange`, optimised for a plain scan of files sorted by `order_by`.

    Unsorted input gets the same partitions but produces more, smaller blocks. Small inputs fall
    back to `repartitionByRange`, as they don't justify the serialization overhead.
    """
    n_rows = rows.count()
    if n_rows < _PACKED_FROM_ROWS:
        return rows.repartitionByRange(*order_by)
    parts = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(n_rows / _ROWS_PER_RANGE),
    )
    sample = (
        rows.select(*order_by)
        .sample(min(1.0, parts * _SAMPLES_PER_RANGE / n_rows), 0)
        .toArrow()
    )
    bounds = sample.take(_ranking(sample)[np.arange(1, parts) * len(sample) // parts])
    blocks = _serialize_partitions(
        rows, partial(_assign_range_partitions, starts=bounds)
    ).repartitionById(parts, "part")
    return blocks.mapInArrow(_deserialize_batches, rows.schema.toNullable())


def _serialize_partitions(rows: DataFrame, partitioner: Partitioner) -> DataFrame:
    def serialize_batches(batches: Batches) -> Batches:
        for chunk in _chunk_batches(batches):
            partition_ids = partitioner(chunk)
            sort_indices = np.argsort(partition_ids, kind="stable")
            unique_ids, offsets = np.unique(
                partition_ids[sort_indices], return_index=True
            )
            for part, (start, stop) in zip(
                unique_ids, pairwise([*offsets, len(chunk)])
            ):
                table = chunk.take(sort_indices[start:stop])
                sink = pa.BufferOutputStream()
                pq.write_table(table, sink, compression="zstd", write_statistics=False)
                columns = [
                    pa.array([part], pa.int32()),
                    pa.array([sink.getvalue().to_pybytes()]),
                ]
                yield pa.record_batch(columns, ["part", "parcel"])

    return rows.mapInArrow(serialize_batches, "part int, parcel binary")


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _PACKED_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _get_partition_ids(rows: pa.Table) -> np.ndarray:
    return rows["part"].to_numpy()


def _assign_range_partitions(rows: pa.Table, starts: pa.Table) -> np.ndarray:
    """Return each row's partition ID: the number of bounds in `starts` at or below its key."""
    keys = pa.concat_tables(
        [starts, rows.select(starts.column_names).cast(starts.schema)]
    )
    sort_indices = _ranking(keys)
    partition_ids = np.empty(len(keys), np.int32)
    partition_ids[sort_indices] = np.cumsum(sort_indices < len(starts))
    return partition_ids[len(starts) :]


def _ranking(keys: pa.Table) -> np.ndarray:
    """Return the indices that sort `keys` in Spark's ascending order (nulls first)."""
    columns = [
        array for column in keys.columns for array in (column.is_valid(), column)
    ]
    sort_table = pa.table(columns, [str(index) for index in range(len(columns))])
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    return pc.sort_indices(sort_table, sort_keys).to_numpy()


def _deserialize_blocks(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for metadata, block in zip(
            batch.drop_columns("parcel").to_pylist(), batch["parcel"]
        ):
            table = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )
            # Make all columns nullable, since nullability may differ between input schemas.
            yield {**metadata, "rows": pa.table(table.columns, table.column_names)}


def _deserialize_batches(batches: Batches) -> Batches:
    for block in _deserialize_blocks(batches):
        yield from block["rows"].to_batches()


def _upsert_batches(batches: Batches, key: list[str]) -> Batches:
    for _, blocks in groupby(_deserialize_blocks(batches), itemgetter("part")):
        key_tables = []
        for is_old, rows in map(itemgetter("is_old", "rows"), blocks):
            if not is_old:
                key_tables.append(rows.select(key))
            elif key_tables:
                update_keys = pa.concat_tables(key_tables)
                rows = rows.join(
                    update_keys, key, join_type="left anti", use_threads=False
                )
            yield from rows.to_batches()
