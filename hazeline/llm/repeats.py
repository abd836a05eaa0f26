"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The corpus's suffix array is too large for one machine, so it is built in partitions:

1. Parse every text into phrases and count them across the corpus in Spark. A window containing a
   unique phrase cannot repeat, which rules out nearly all non-duplicate text.
2. Group the remaining windows into overlapping runs (segments) and partition them by anchor: the
   window's minimum rolling hash. Identical windows have the same anchor. Identical segments are
   deduplicated first.
3. Each partition is highly repetitive. Its task combines the suffix arrays of the partition's
   dictionary and parse to sort the text's suffixes, then compares adjacent ones.

Rolling hash collisions only send more windows to step 3, so the result is exact. If an anchor is
skewed, with too many distinct segments for one task, its segments are split into strips of a few
windows and repartitioned by a hash of nearly all their content. Only strips that are still skewed,
such as those at the boundary of a common passage, fall back to counting each window in Spark.

Word-level passages follow the same steps, using a 64-bit hash of each word in place of each byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from hazeline.llm.arrays import (
    RaggedArray,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from hazeline.llm.batches import Batches, split_batches_by_size
from hazeline.llm.frames import Store, intermediates, materialize
from hazeline.llm.prefix_free import PrefixFreeParser
from hazeline.llm.words import hash_words

MIN_BYTES = 400
CROWDED_SEGMENTS = 512

_ROW_KEY = ["name", "version"]
_PHRASES_PER_WINDOW = 8
_PHRASES_PER_PASSAGE = 6
_WINDOWS_PER_SEGMENT = 1024
_PARSED_AT_ONCE = 1 << 19
_SORTED_AT_ONCE = 1 << 18
_CUT_AT_ONCE = 1 << 16
_SPANS = "array<struct<start: long, stop: long>>"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


@dataclass(frozen=True)
class _RepeatWindow:
    """The minimum match that counts as a repeat: `length` consecutive symbols (bytes or words)."""

    length: int
    of_words: bool = False

    def __post_init__(self) -> None:
        if self.length < 2:
            param_name = "passage_words" if self.of_words else "min_bytes"
            raise ValueError(f"{param_name} must be at least 2")

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(np.uint64 if self.of_words else np.uint8)

    @property
    def parser(self) -> PrefixFreeParser:
        max_width, n_phrases = (
            (4, _PHRASES_PER_PASSAGE) if self.of_words else (16, _PHRASES_PER_WINDOW)
        )
        width = min(max_width, 1 << self.length.bit_length() - 2)
        return PrefixFreeParser(width, max(1, (self.length - width) // n_phrases))

    @property
    def per_strip(self) -> int:
        """Maximum windows per strip. The square root balances strip count against strip size."""
        return isqrt(self.length)

    def symbols(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.from_arrow(texts)
        return hash_words(data) if self.of_words else data


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_segments: int = CROWDED_SEGMENTS,
    passage_words: int | None = None,
) -> DataFrame:
    """Add `spans`, the maximal ranges of repeated bytes, and `remainder`, the bytes outside them.

    A byte of the UTF-8 text is repeated if it is part of a substring of `min_bytes` bytes that also
    occurs elsewhere, in the same document or another. Substrings never cross document boundaries.
    Every occurrence counts, including the first, so long duplicate rows have an empty remainder.
    An empty or null text has no spans. A doc_id may be null or duplicated. `crowded_segments` is
    the skew threshold and affects only how work is partitioned.

    If `passage_words` is set, also add `passages`: the maximal ranges of zero-based word positions
    covered by a repeat of that many words, regardless of byte length. Words are delimited by any
    kind or amount of ASCII whitespace. Passages are only reported, not removed from `remainder`.
    """
    new_cols = {"spans": "cut.spans", "remainder": "cut.remainder"}
    passage = None
    if passage_words is not None:
        new_cols["passages"], passage = "passages", _RepeatWindow(
            passage_words, of_words=True
        )
    return _extract_repeats(
        docs, _RepeatWindow(min_bytes), crowded_segments, passage=passage
    ).select(
        *[col("row")[name].alias(name) for name in docs.drop(*new_cols).columns],
        *new_cols.values(),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each text.

    A multibyte character partly covered by a span is removed entirely. Rows left with only
    whitespace after removal are dropped. Rows without spans, including null texts, are unchanged.
    """
    rows = _extract_repeats(
        docs, _RepeatWindow(min_bytes), CROWDED_SEGMENTS, whole_characters=True
    )
    has_no_spans = size("cut.spans") == 0
    remainder = col("cut.remainder").cast("string")
    text = when(has_no_spans, col("row.text")).otherwise(remainder)
    filtered = rows.filter(has_no_spans | remainder.rlike(r"\S"))
    return filtered.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _extract_repeats(
    docs: DataFrame,
    window: _RepeatWindow,
    skew_threshold: int,
    whole_characters: bool = False,
    passage: _RepeatWindow | None = None,
) -> DataFrame:
    rows = docs.select(
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("name"),
        F.hash("text").alias("version"),
        struct("*").alias("row"),
    )

    def apply_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        return _apply_spans(texts, bounds, whole_characters)

    # Marked nondeterministic only so that a filter on the result doesn't evaluate the UDF twice.
    spans_udf = arrow_udf(
        apply_spans, f"spans {_SPANS}, remainder binary"
    ).asNondeterministic()
    joined = rows.join(
        _find_repeat_bounds(rows, window, skew_threshold), _ROW_KEY, "left"
    )
    columns = [spans_udf("row.text", "bounds").alias("cut")]
    if passage:
        word_bounds = _find_repeat_bounds(
            rows, passage, skew_threshold
        ).withColumnRenamed("bounds", "words")
        joined = joined.join(word_bounds, _ROW_KEY, "left")
        columns.append(arrow_udf(_merge_bounds, _SPANS)("words").alias("passages"))
    return joined.select("row", *columns)


def _find_repeat_bounds(
    rows: DataFrame, window: _RepeatWindow, skew_threshold: int
) -> DataFrame:
    """Return `bounds` for each text with repeats: flattened (start, stop) pairs that may overlap."""
    texts = rows.select(*_ROW_KEY, "row.text").filter(
        octet_length("text") >= window.length
    )
    with intermediates(rows.sparkSession) as store:
        unique_phrases = store(_find_unique_phrases(texts, window))
        segments = texts.join(unique_phrases, _ROW_KEY, "left").mapInArrow(
            partial(_split_into_segments, window=window),
            "name long, version int, offset long, anchor long, content binary",
        )
        segments = store(segments.withColumn("digest", unhex(sha2("content", 256))))
        repeats = _find_repeats_in_segments(
            segments.withColumn("count", lit(1)), window, skew_threshold, store
        )
        return materialize(
            segments.join(repeats, "digest")
            .groupBy(_ROW_KEY)
            .agg(flatten(collect_set(expr("array(offset + start, offset + stop)"))))
            .toDF(*_ROW_KEY, "bounds")
        )


def _find_unique_phrases(texts: DataFrame, window: _RepeatWindow) -> DataFrame:
    """Return the indices of each text's phrases that occur only once in the corpus."""
    parser = window.parser

    def hash_phrases(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _PARSED_AT_ONCE):
            data = window.symbols(batch["text"])
            hashes = parser.hashes(data.values)
            triggers = parser.triggers(data, hashes)
            row_idx = data.rows_at(triggers)
            complete = np.flatnonzero(row_idx[:-1] == row_idx[1:])
            phrase_hashes = (
                np.add.reduceat(hashes, triggers)[complete]
                + hashes[triggers[complete + 1]]
            )
            phrase_idx = (
                complete - np.searchsorted(triggers, data.offsets)[row_idx[complete]]
            )
            keys = batch.select(_ROW_KEY).take(row_idx[complete]).columns
            columns = [*keys, phrase_idx.astype(np.int32), phrase_hashes.view(np.int64)]
            yield pa.record_batch(columns, names=[*_ROW_KEY, "number", "phrase"])

    return (
        texts.mapInArrow(
            hash_phrases, "name long, version int, number int, phrase long"
        )
        .groupBy("phrase")
        .agg(
            count("*").alias("uses"),
            *[F.min(c).alias(c) for c in [*_ROW_KEY, "number"]],
        )
        .filter("uses = 1")
        .groupBy(_ROW_KEY)
        .agg(sort_array(collect_list("number")).alias("unique"))
    )


def _split_into_segments(batches: Batches, window: _RepeatWindow) -> Batches:
    """Yield segments: runs of windows that share an anchor and contain no unique phrase."""
    parser, length = window.parser, window.length
    for batch in split_batches_by_size(batches, "text", _PARSED_AT_ONCE):
        data = window.symbols(batch["text"])
        hashes = parser.hashes(data.values)
        triggers = parser.triggers(data, hashes)
        counts = batch["unique"].value_lengths().fill_null(0).to_numpy()
        phrase_offsets = np.searchsorted(triggers, data.offsets[:-1])
        unique_idx = (
            np.repeat(phrase_offsets, counts) + batch["unique"].flatten().to_numpy()
        )

        # Skip windows that contain a unique phrase or extend past the end of their text.
        skip_starts = (
            np.append(triggers[unique_idx + 1] + parser.width, data.offsets + 1)
            - length
        )
        skip_stops = np.append(triggers[unique_idx] + 1, data.offsets)
        skip_starts, skip_stops = merge_spans(
            skip_starts[skip_starts < skip_stops], skip_stops[skip_starts < skip_stops]
        )
        candidate_starts = skip_stops[:-1]
        candidate_counts = skip_starts[1:] - skip_stops[:-1]
        if not len(candidate_starts):
            continue

        hashes_per_window = length - parser.width + 1
        sizes = candidate_counts + hashes_per_window - 1
        minima = _sliding_minima(
            hashes[concat_ranges(candidate_starts, sizes)], hashes_per_window
        )
        anchors = minima[
            concat_ranges(lengths_to_offsets(sizes)[:-1], candidate_counts)
        ]
        windows = concat_ranges(candidate_starts, candidate_counts)
        run_offsets, counts = runs(anchors, windows - np.arange(len(windows)))
        run_offsets, counts = runs(
            np.repeat(run_offsets, counts),
            concat_ranges(0, counts) // _WINDOWS_PER_SEGMENT,
        )

        starts = windows[run_offsets]
        row_idx = data.rows_at(starts)
        contents = _to_binary_slices(data.values, starts, counts + length - 1)
        keys = batch.select(_ROW_KEY).take(row_idx).columns
        columns = [
            *keys,
            starts - data.offsets[row_idx],
            anchors[run_offsets].view(np.int64),
            contents,
        ]
        yield pa.record_batch(columns, names=[*_ROW_KEY, "offset", "anchor", "content"])


def _to_binary_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffer = values.tobytes()
    itemsize = values.itemsize
    byte_ranges = zip(
        (starts * itemsize).tolist(), ((starts + lengths) * itemsize).tolist()
    )
    return pa.array([buffer[start:stop] for start, stop in byte_ranges], pa.binary())


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeats_in_segments(
    segments: DataFrame,
    window: _RepeatWindow,
    crowded_segments: int,
    store: Store,
    are_strips: bool = False,
) -> DataFrame:
    """Return the repeated (`start`, `stop`) ranges of each distinct segment, keyed by `digest`.

    Each row of `segments` represents `count` occurrences of its `content`.
    """
    anchor_sizes = segments.groupBy("anchor").agg(
        count_distinct("digest").alias("size")
    )
    skewed_anchors = store(
        anchor_sizes.filter(col("size") > crowded_segments).select("anchor")
    )

    def deduplicate_segments(join_type: str) -> DataFrame:
        # Aggregate duplicates first, since joining on anchor would shuffle them all to one task.
        deduplicated = segments.groupBy("anchor", "content").agg(
            F.sum("count").alias("count")
        )
        filtered = deduplicated.join(skewed_anchors, "anchor", join_type)
        return filtered.withColumn("digest", unhex(sha2("content", 256)))

    partitioned = (
        deduplicate_segments("left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = partitioned.mapInArrow(
        partial(_search_anchor_batches, window=window),
        "digest binary, start long, stop long",
    )
    if skewed_anchors.isEmpty():
        return repeats
    skewed_segments = deduplicate_segments("left_semi")
    if are_strips:
        return repeats.unionByName(_count_windows(skewed_segments, window))
    return repeats.unionByName(
        _find_repeats_by_strips(skewed_segments, window, crowded_segments, store)
    )


def _find_repeats_by_strips(
    segments: DataFrame, window: _RepeatWindow, crowded_segments: int, store: Store
) -> DataFrame:
    """Split distinct segments into strips and search them, anchoring each by its core's hash."""
    length = window.length
    itemsize = window.dtype.itemsize
    strips = segments.mapInArrow(
        partial(_split_into_strips, window=window),
        "segment binary, first long, last long, count long, core int, content binary",
    )
    core = substring(
        "content",
        col("core") * itemsize + 1,
        (length - window.per_strip + 1) * itemsize,
    )
    digest = unhex(sha2("content", 256))
    strips = store(strips.withColumns({"anchor": xxhash64(core), "digest": digest}))
    repeats = _find_repeats_in_segments(
        strips, window, crowded_segments, store, are_strips=True
    )
    # Ranges that start within `length` of each other overlap, so each group merges into one range.
    return (
        strips.join(repeats, "digest")
        .selectExpr(
            "segment AS digest", "first + start AS start", "last + stop AS stop"
        )
        .groupBy("digest", floor(col("start") / length))
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .select("digest", "start", "stop")
    )


def _split_into_strips(batches: Batches, window: _RepeatWindow) -> Batches:
    """Split segments into strips: runs of windows sharing a core (all but a few of their symbols).

    Cores are aligned to a grid based on the anchor's first position in a window, so identical
    windows have identical cores. Periodic text yields consecutive identical strips. These repeat in
    full, so they are collapsed into one row with the offsets of the `first` and `last` occurrence.
    """
    length = window.length
    for batch in split_batches_by_size(batches, "content", _CUT_AT_ONCE):
        texts = RaggedArray.from_arrow(batch["content"], window.dtype)
        hashes = window.parser.hashes(texts.values).view(np.int64)
        anchor_pos = np.flatnonzero(
            hashes == np.repeat(batch["anchor"].to_numpy(), texts.lengths)
        )
        windows = concat_ranges(texts.offsets[:-1], texts.lengths - length + 1)
        core_offsets = (
            anchor_pos[np.searchsorted(anchor_pos, windows)] - windows
        ) % window.per_strip
        run_offsets, counts = runs(windows + core_offsets)

        starts = windows[run_offsets]
        row_idx = texts.rows_at(starts)
        contents = _to_binary_slices(texts.values, starts, counts + length - 1)
        first_idx, n_copies = runs(
            row_idx, contents.dictionary_encode().indices.to_numpy()
        )
        offsets = starts - texts.offsets[row_idx]
        segment_idx = row_idx[first_idx]
        yield pa.record_batch(
            {
                "segment": batch["digest"].take(segment_idx),
                "first": offsets[first_idx],
                "last": offsets[first_idx + n_copies - 1],
                "count": batch["count"].to_numpy()[segment_idx] * n_copies,
                "core": core_offsets[run_offsets[first_idx]].astype(np.int32),
                "content": contents.take(first_idx),
            }
        )


def _search_anchor_batches(batches: Batches, window: _RepeatWindow) -> Batches:
    parser, length = window.parser, window.length
    for batch in _batch_by_anchor(batches):
        texts = RaggedArray.from_arrow(batch["content"], window.dtype)
        is_duplicate = batch["count"].to_numpy() > 1
        anchors = batch["anchor"].to_numpy()
        # Duplicate segments repeat in full, so anchors with only duplicates need no suffix sort.
        needs_search = np.isin(anchors, anchors[~is_duplicate])
        search_mask = np.repeat(needs_search, texts.lengths)
        candidates = RaggedArray.of_lengths(
            texts.values[search_mask], texts.lengths[needs_search]
        )
        is_repeated = np.zeros(len(search_mask), bool)
        is_repeated[search_mask] = parser.repeated_windows(candidates, length)
        is_repeated[
            concat_ranges(
                texts.offsets[:-1][is_duplicate],
                texts.lengths[is_duplicate] - length + 1,
            )
        ] = True
        windows = np.flatnonzero(is_repeated)
        run_offsets, counts = runs(windows - np.arange(len(windows)))
        row_idx = texts.rows_at(windows[run_offsets])
        starts = windows[run_offsets] - texts.offsets[row_idx]
        columns = [batch["digest"].take(row_idx), starts, starts + counts + length - 1]
        yield pa.record_batch(columns, names=["digest", "start", "stop"])


def _batch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split a sorted partition into small batches, keeping each anchor's segments together."""
    pending = []
    for batch in split_batches_by_size(batches, "content", _SORTED_AT_ONCE):
        rows = pa.concat_batches([*pending, batch])
        last_anchor_start = runs(rows["anchor"].to_numpy())[0][-1]
        yield rows[:last_anchor_start]
        pending = [rows[last_anchor_start:]]
    yield from pending


def _count_windows(strips: DataFrame, window: _RepeatWindow) -> DataFrame:
    """Find repeats by grouping individual windows by SHA-256, which spreads skewed anchors evenly.

    A unique window's aggregate carries its position, so frequent windows need not be joined back.
    """
    length = window.length
    itemsize = window.dtype.itemsize
    starts = sequence(lit(0), (octet_length("content") / itemsize).cast("int") - length)
    content = substring("content", col("start") * itemsize + 1, length * itemsize)
    unique_windows = (
        strips.withColumn("start", explode(starts))
        .groupBy(unhex(sha2(content, 256)))
        .agg(
            F.sum("count").alias("uses"),
            *[F.min(c).alias(c) for c in ("digest", "start")],
        )
        .filter("uses = 1")
        .groupBy("digest")
        .agg(collect_list("start").alias("unique"))
    )
    repeated_starts = array_except("starts", coalesce("unique", array()))
    start = array_min(repeated_starts)
    stop = array_max(repeated_starts) + length
    # All windows in a strip overlap, so the repeated ones form a single range.
    return (
        strips.select("digest", starts.alias("starts"))
        .join(unique_windows, "digest", "left")
        .select("digest", start.alias("start"), stop.alias("stop"))
        .filter("start IS NOT NULL")
    )


def _merge_bounds(bounds: pa.Array) -> pa.Array:
    all_spans = [[] for _ in range(len(bounds))]
    for spans, row_bounds in zip(all_spans, bounds):
        if row_bounds.is_valid:
            starts, stops = merge_spans(*row_bounds.values.to_numpy().reshape(-1, 2).T)
            spans.extend(zip(starts.tolist(), stops.tolist()))
    return pa.array(all_spans, _ARROW_SPANS)


def _apply_spans(texts: pa.Array, bounds: pa.Array, whole_characters: bool) -> pa.Array:
    data = RaggedArray.from_arrow(texts)
    all_spans = []
    remainders = []
    for row_idx, row_bounds in enumerate(bounds):
        spans, pieces = [], [data[row_idx].tobytes()]
        if row_bounds.is_valid:
            starts, stops = merge_spans(*row_bounds.values.to_numpy().reshape(-1, 2).T)
            spans = list(zip(starts.tolist(), stops.tolist()))
            pieces = [
                pieces[0][start:stop]
                for start, stop in zip([0, *stops], [*starts, None])
            ]
            if whole_characters:
                pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
        all_spans.append(spans)
        remainders.append(b"".join(pieces))
    columns = [pa.array(all_spans, _ARROW_SPANS), pa.array(remainders, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "remainder"])
