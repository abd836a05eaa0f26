"""Storage of a corpus as a single token stream in grammar-compressed shards.

A corpus is a directory of Parquet files with one row per shard. Documents never span shards:

    part, start_in_part         the doc_id range partition and the shard's token offset within it
    n_tokens                    the number of tokens in the shard
    doc_ids, doc_lengths        the ids and token counts of its documents, in order
    first_rule                  the lowest symbol that denotes a rule rather than a token id
    left, right, lengths        each rule's two symbols and its expanded length in tokens
    symbols                     the compressed sequence

The last four are little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from hazeline.llm.arrays import TOKEN_ID, RaggedArray
from hazeline.llm.batches import CHUNK_BYTES, Batches, split_batches_by_size
from hazeline.llm.frames import write_table
from hazeline.llm.grammar import Grammar, compress
from hazeline.llm.tokenizer import library_encoder
from hazeline.schemas import LONG, schema
from hazeline.session import create_small_dataframe

_UNBOUNDED_STOP = (1 << 63) - 1
_GRAMMAR_ARRAYS = ("left", "right", "lengths", "symbols")
SHARD_SCHEMA = schema(
    part=LONG,
    start_in_part=LONG,
    n_tokens=LONG,
    doc_ids=ArrayType(LONG),
    doc_lengths=ArrayType(LONG),
    first_rule=LONG,
    **dict.fromkeys(_GRAMMAR_ARRAYS, BinaryType()),
)


def write_shards(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_bytes: int = CHUNK_BYTES,
) -> None:
    """Write each document's token ids and `end_id` to a new directory, in ascending doc_id order.

    A shard holds about `shard_bytes` of text, or one larger document. An empty or null text encodes
    to just `end_id`. Every row is written: null doc_ids sort first, and duplicate doc_ids are
    ordered by text hash. Other columns are ignored.
    """
    encoder = library_encoder(docs.sparkSession, tokenizer_file)
    arrow_schema = to_arrow_schema(SHARD_SCHEMA)

    def encode_partition(batches: Batches) -> Batches:
        offset = 0
        for batch in split_batches_by_size(batches, "text", shard_bytes):
            token_ids = encoder.get().encode_documents(
                RaggedArray.from_arrow(batch["text"]), end_id
            )
            grammar = compress(token_ids.values)
            shard = {
                "part": batch["part"][0].as_py(),
                "start_in_part": offset,
                "n_tokens": len(token_ids.values),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": token_ids.lengths,
                "first_rule": grammar.first_rule,
                **{name: getattr(grammar, name).tobytes() for name in _GRAMMAR_ARRAYS},
            }
            offset += len(token_ids.values)
            yield pa.RecordBatch.from_pylist([shard], arrow_schema)

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text", xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text", spark_partition_id().alias("part"))
    )
    write_table(sorted_docs.mapInArrow(encode_partition, SHARD_SCHEMA), path)


def read_shards(
    spark: SparkSession, path: str, start: int = 0, stop: int = _UNBOUNDED_STOP
) -> DataFrame:
    """Read the shards overlapping tokens `[start, stop)`, adding their global offsets as `start`.

    The collected and broadcast totals have one row per task that wrote the corpus.
    Parquet statistics let the scan skip the files of partitions outside the range.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    rows = []
    offset = 0
    for part, n_tokens in sorted(shards.groupBy("part").sum("n_tokens").collect()):
        if offset < stop and offset + n_tokens > start:
            rows.append({"part": part, "start": offset})
        offset += n_tokens
    partition_filter = (
        col("part").between(rows[0]["part"], rows[-1]["part"]) if rows else lit(False)
    )
    partition_offsets = broadcast(
        create_small_dataframe(spark, rows, schema(part=LONG, start=LONG))
    )
    start_col = col("start")
    end_col = col("start") + col("n_tokens")
    return (
        shards.where(partition_filter)
        .join(partition_offsets, "part")
        .withColumn("start", start_col + col("start_in_part"))
        .where(greatest(start_col, lit(start)) < least(end_col, lit(stop)))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset, `n_tokens` and `ids`, end token included."""

    def decompress_documents(batches: Batches) -> Batches:
        for shard, grammar in _deserialize_shards(batches):
            token_ids = RaggedArray.of_lengths(grammar.extract(), shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_arrow(),
                }
            )

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return read_shards(spark, path).mapInArrow(decompress_documents, output_schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read tokens `[start, stop)` as one row of `start` and `ids` per overlapping shard.

    Only the symbols that overlap the range are expanded.
    """

    def extract_range(batches: Batches) -> Batches:
        for shard, grammar in _deserialize_shards(batches):
            token_ids = grammar.extract(start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [token_ids.tobytes()]}
            )

    return read_shards(spark, path, start, stop).mapInArrow(
        extract_range, "start long, ids binary"
    )


def _deserialize_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            arrays = [np.frombuffer(shard[name], TOKEN_ID) for name in _GRAMMAR_ARRAYS]
            yield shard, Grammar(shard["first_rule"], *arrays)
