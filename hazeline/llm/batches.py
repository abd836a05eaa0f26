"""Helpers for running NumPy code over Spark's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from hazeline.llm.arrays import RaggedArray, chunk_slices, runs

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array]
Built = TypeVar("Built")

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_batches_by_size(
    batches: Batches, column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about `target_bytes` of `column`."""
    for batch in batches:
        for rows in chunk_slices(byte_lengths(batch[column]), target_bytes):
            yield batch[rows]


def group_batches_by_key(
    batches: Batches, *key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream the groups of a partition sorted by `key`. Key columns must not contain nulls."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[name].to_numpy(zero_copy_only=False) for name in key]
            for start, count in zip(*runs(*key_columns)):
                yield [column[start] for column in key_columns], batch.slice(
                    start, count
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), group)


def add_text_features(
    docs: DataFrame, feature_fn: Callable[[RaggedArray], Columns], ddl: str
) -> DataFrame:
    """Add the small feature columns that `feature_fn` computes from `text`, with schema `ddl`.

    Only the text is sent to the Python worker, and only the features are returned.
    """
    schema = StructType.fromDDL(ddl)

    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows] for rows in chunk_slices(byte_lengths(texts), CHUNK_BYTES)
        )
        results = (feature_fn(RaggedArray.from_arrow(chunk)) for chunk in chunks)
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(r, schema.names) for r in results]
        )

    features = arrow_udf(compute_features, schema)("text")
    return docs.withColumns({name: features[name] for name in schema.names})


def convert_column(
    df: DataFrame, column: str, convert: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Replace a large column with the columns that `convert` derives from it, with schema `ddl`."""
    added_schema = StructType.fromDDL(ddl)
    source = df.drop(*[name for name in added_schema.names if name != column])
    output_schema = StructType([*source.drop(column).schema, *added_schema])

    def convert_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, column):
            other_cols = batch.drop_columns(column).columns
            yield pa.record_batch(
                [*other_cols, *convert(batch[column])], names=output_schema.names
            )

    return source.mapInArrow(convert_batches, output_schema)


class WorkerSingleton(Generic[Built]):
    """An object built lazily once per Python worker and reused across all tasks of a job.

    Workers retain broadcast values between tasks, so the object is cached inside one.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], Built], source: str
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        """Return this worker's instance, calling `factory(source)` on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
