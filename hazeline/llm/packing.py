"""Pack documents into training sequences with little padding and no unnecessary splits.

Best-fit decreasing bin packing runs on the length histogram, whose size depends only on the
capacity. The resulting plan assigns slots to each length, and each piece is matched to a slot by
its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hazeline.llm.arrays import RaggedArray, concat_ranges
from hazeline.llm.batches import Batches, split_batches_by_size
from hazeline.llm.frames import materialize
from hazeline.llm.tokenizer import library_encoder
from hazeline.schemas import LONG, schema
from hazeline.session import create_small_dataframe

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotAssignment(NamedTuple):
    """Placement of the pieces of a given `length` with ranks in [`first_rank`, `stop_rank`).

    They fill consecutive sequences from `first_sequence`, with `each` pieces per sequence starting
    at `offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    each: int
    offset: int


class _SequenceGroup(NamedTuple):
    """`count` consecutive sequences starting at `first`, each with remaining capacity `room`."""

    room: int
    first: int
    count: int


def split_into_pieces(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    An empty or null text yields one piece containing only `end_id`. Rows are split independently,
    even if their doc_id is null or duplicated. Other columns are ignored.
    """
    encoder = library_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text"):
            ids = encoder.get().encode_documents(
                RaggedArray.from_arrow(batch["text"]), end_id
            )
            counts = -(-ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(ids)), counts)
            piece_idx = concat_ranges(0, counts)
            lengths = np.minimum(ids.lengths[row_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": RaggedArray.of_lengths(ids.values, lengths).to_arrow(),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = CAPACITY
) -> list[SlotAssignment]:
    """Build a best-fit decreasing packing plan for `histogram[length]` pieces of each length.

    Sequences with equal remaining capacity are filled as a group. Each length adds at most three
    groups, and a group's remaining capacity at least halves whenever the whole group is filled, so
    the plan has O(capacity * log(capacity)) entries regardless of the number of pieces.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan = []
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free, first, count = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(free // length, n_pieces - rank)
            used = min(count, (n_pieces - rank) // per_seq)
            plan.append(
                SlotAssignment(
                    length, rank, rank + used * per_seq, first, per_seq, capacity - free
                )
            )
            rank += used * per_seq
            insort(groups, _SequenceGroup(free - per_seq * length, first, used))
            if used < count:
                insort(groups, _SequenceGroup(free, first + used, count - used))
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, splits: int = 1024
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and gap-free.

    Requires `doc_id`, `piece` and `length`; other columns are passed through. Pieces of the same
    length are ranked in `splits` hash buckets to avoid skew on common lengths. Duplicate rows each
    get their own slot, and empty input produces no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    plan = plan_slots(dict(pieces.groupBy("length").count().collect()), capacity)
    slot_schema = schema(**dict.fromkeys(SlotAssignment._fields, LONG))
    slots = create_small_dataframe(
        pieces.sparkSession, [entry._asdict() for entry in plan], slot_schema
    )

    in_rank_range = (col("rank") >= col("first_rank")) & (
        col("rank") < col("stop_rank")
    )
    return (
        _rank_within_length(pieces, splits)
        .join(broadcast(slots), "length")
        .filter(in_rank_range)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and each piece's doc_id, index and offset."""
    members = array_sort(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), members.alias("members"))
        .select(
            "sequence_id",
            "n_tokens",
            col("members.doc_id").alias("doc_ids"),
            col("members.piece").alias("pieces"),
            col("members.offset").alias("offsets"),
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame, splits: int) -> DataFrame:
    bucket = pmod(xxhash64("doc_id", "piece"), lit(splits)).alias("split")
    bucketed = pieces.select(
        col("length").cast("long"), bucket, struct("*").alias("row")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("split"))
    offsets = (
        bucketed.groupBy("length", "split")
        .count()
        .select("length", "split", (running_count - col("count")).alias("earlier"))
    )
    bucket_window = Window.partitionBy("length", "split").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    return bucketed.join(offsets, ["length", "split"]).select(
        "length", "row", rank.alias("rank")
    )
