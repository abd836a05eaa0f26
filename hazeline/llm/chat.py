"""Format conversations with text, image, audio and document parts for fine-tuning."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.batches import Batches
from hazeline.llm.chat_template import (
    CONVERSATION_START,
    PlaceholderExpansion,
    TranscriptBuilder,
    extract_loss_text,
    parse_turns,
)

# All supported part fields. A part needs only `type` and the fields that its type uses.
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
SECTION_TURNS = 1024
SEGMENT_CHARS = 1 << 20

_LONG, _TEXT = pa.int64(), pa.string()
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": _LONG,
        "section": _LONG,
        "segment": _LONG,
        "whole": pa.bool_(),
        "n_turns": _LONG,
        "text": _TEXT,
        "loss_spans": pa.list_(pa.struct({"start": _LONG, "stop": _LONG})),
        "attachments": pa.list_(
            pa.struct(
                {"type": _TEXT, "uri": _TEXT, "position": _LONG, "n_tokens": _LONG}
            )
        ),
        "attachment_tokens": _LONG,
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": _LONG,
        "n_turns": _LONG,
        "turns_sha256": _TEXT,
        "loss_chars": _LONG,
        "loss_sha256": _TEXT,
        "formatted_chars": _LONG,
    }
)
_NULL_TURN_SENTINEL = (1 << 63) - 1
_BATCH_ROWS = 64


def text_parts(text: Column | str = "text") -> Column:
    """Wrap a plain text column in a single-element `parts` array."""
    text_col = col(text) if isinstance(text, str) else text
    return array(struct(lit("text").alias("type"), text_col.alias("text")))


def format_conversations(
    turns: DataFrame,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    section_turns: int = SECTION_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`).

    Each output row has the formatted `text`, the `loss_spans` covering assistant text, and the
    `attachments` for its placeholders with their token counts. A typical conversation produces one
    row, flagged `whole`. A very large one is split into a `section` per `section_turns` turn
    numbers to distribute it across tasks, and each section into a `segment` per `segment_chars`.
    Concatenating the texts in (section, segment) order gives the full conversation.

    Each input row is one turn. Null turn numbers sort last; ties are broken by role, then parts.
    A null role, part or text is treated as empty. Rows with a null conv_id form one conversation.
    Other columns are ignored.
    """
    sectioned_df = turns.select(
        col("conv_id").cast("long"),
        expr(f"coalesce(turn div {section_turns}, {_NULL_TURN_SENTINEL})").alias(
            "section"
        ),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    min_section = F.min("section")
    max_section = F.max("section")
    start_markers_df = sectioned_df.groupBy("conv_id").agg(
        min_section.alias("section"), (min_section == max_section).alias("whole")
    )
    sorted_df = (
        sectioned_df.unionByName(
            start_markers_df.withColumn("opens", lit(True)), allowMissingColumns=True
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", desc("opens"), "turn", "role", "parts"
        )
    )

    def format_partition(batches: Batches) -> Batches:
        return _rows_to_batches(
            _format_segments(_batches_to_rows(batches), expansion, segment_chars),
            _SEGMENT_SCHEMA,
        )

    return sorted_df.mapInArrow(format_partition, from_arrow_schema(_SEGMENT_SCHEMA))


def audit(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations into counts and digests for reconciliation with the source.

    `turns_sha256` hashes each role and text, each followed by a newline, and `loss_sha256` hashes
    the text in the loss spans. Unsplit conversations need no shuffle. Hashing is sequential, so
    the segments of a split conversation stream through one task, which holds only a few at a time.
    """
    segments_df = formatted_df.select(
        "conv_id", "section", "segment", "whole", "text", "loss_spans"
    )
    split_df = segments_df.where("NOT whole").repartition("conv_id")
    sorted_df = segments_df.where("whole").union(
        split_df.sortWithinPartitions("conv_id", "section", "segment")
    )

    def audit_partition(batches: Batches) -> Batches:
        conversations = groupby(_batches_to_rows(batches), itemgetter("conv_id"))
        return _rows_to_batches(
            (_digest_conversation(*conversation) for conversation in conversations),
            _AUDIT_SCHEMA,
        )

    return sorted_df.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


def _format_segments(
    rows: Iterable[dict], expansion: PlaceholderExpansion, segment_chars: int
) -> Iterator[tuple]:
    def build_transcripts(
        turns: Iterable[dict],
    ) -> Iterator[tuple[bool, TranscriptBuilder]]:
        is_whole = False
        builder = TranscriptBuilder(expansion)
        for turn in turns:
            if builder.n_turns and builder.length >= segment_chars:
                yield False, builder
                is_whole = False
                builder = TranscriptBuilder(expansion)
            if turn["opens"]:
                is_whole = turn["whole"]
                builder.write(CONVERSATION_START)
            else:
                builder.add_turn(turn["role"], turn["parts"] or [])
        yield is_whole, builder

    for key, turns in groupby(rows, itemgetter("conv_id", "section")):
        for segment_idx, (is_whole, segment) in enumerate(build_transcripts(turns)):
            text = "".join(segment.pieces)
            attachment_tokens = sum(n_tokens for *_, n_tokens in segment.attachments)
            yield *key, segment_idx, is_whole, segment.n_turns, text, segment.loss_spans, segment.attachments, attachment_tokens


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = extract_loss_text(segment["text"], segment["loss_spans"])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _batches_to_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
