"""Deduplication and upserts that produce one row per sensor and timestamp.

Duplicates are removed by aggregation rather than window functions. Partial aggregation runs before
the shuffle, so even a heavily skewed key shuffles only one row per input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hazeline.functions.times import date_of
from hazeline.schemas import CHANNELS, KEY, POSITION

# Bloom filter settings for `prefilter_by_keys`. Each key sets a few bits in a single 64-bit word.
_BLOOM_FILTER_MIN_KEYS = 1000
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
_MOST_WORDS = 1 << 20


def get_latest_versions(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the latest values and the earliest position by `order_by`.

    Nulls are preserved in both cases, since a revision may retract a reading.
    """
    value_cols = _values(updates, order_by)
    sort_key = struct(*order_by)
    immutable_cols = [name for name in value_cols if name in POSITION]
    mutable_cols = [name for name in value_cols if name not in POSITION]
    deduplicated = updates.groupBy(KEY).agg(
        min_by(struct(*immutable_cols), sort_key).alias("first"),
        max_by(struct(*mutable_cols), sort_key).alias("last"),
    )
    return deduplicated.select(*KEY, "first.*", "last.*")


def get_first_versions(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the earliest update per key by `order_by`, for feeds whose revisions are ignored."""
    earliest = min_by(struct(*_values(updates, order_by)), struct(*order_by))
    return updates.groupBy(KEY).agg(earliest.alias("first")).select(*KEY, "first.*")


def upsert(stored: DataFrame, updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `stored`, overwriting values but keeping existing rows' positions."""
    first = coalesce("old", "new")
    last = coalesce("new", "old")
    merged = [
        (first if name in POSITION else last)[name].alias(name)
        for name in _values(stored)
    ]
    return _join_old_and_new(stored, updates, order_by).select(*KEY, *merged)


def prefilter_by_keys(
    stored: DataFrame, updates: DataFrame, key: Sequence[str], n_updates: int
) -> DataFrame:
    """Prefilter `stored` with a broadcast Bloom filter of the update keys, without shuffling it.

    The result has every match plus some false positives, so follow it with an exact join. The
    filter size is capped, so the false positive rate rises beyond four million keys. Small key
    sets skip the filter, since Spark broadcasts them directly.
    """
    if n_updates < _BLOOM_FILTER_MIN_KEYS:
        return stored
    key_hash = xxhash64(*key)
    word_index = shiftrightunsigned(key_hash, 32) % min(
        n_updates // _KEYS_PER_WORD, _MOST_WORDS
    )
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = updates.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return stored.join(broadcast(bloom_filter), might_contain, "left_semi")


def changed_rows(
    stored: DataFrame, latest: DataFrame, key: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the rows that upserting `latest` would insert or update.

    `latest` must have one row per key. Existing rows retain their `keep` columns. `is_news` is
    false if only `ingested_at` differs. Columns found only in `stored` are passed through, and are
    null for new keys.
    """
    value_cols = [name for name in latest.columns if name not in key]
    mutable_cols = [name for name in value_cols if name not in keep]
    stored_cols = [name for name in stored.columns if name not in key]
    is_new = isnull("old")

    def differs(names: Sequence[str]) -> Column:
        return is_new | (struct(*names) != struct(*[f"old.{name}" for name in names]))

    def merge_column(name: str) -> Column:
        if name in mutable_cols:
            return col(name)
        insert_value = col(name) if name in value_cols else None
        return when(is_new, insert_value).otherwise(col(f"old.{name}")).alias(name)

    data_changed = differs(
        [name for name in mutable_cols if name != "ingested_at"]
    ).alias("is_news")
    # A left join can't broadcast its left side, but a semi join can broadcast the keys. Spark does
    # so for small key sets, and then shuffles only the stored rows that have an update.
    matched = stored.join(latest, list(key), "left_semi")
    joined = latest.join(
        matched.select(*key, struct(*stored_cols).alias("old")), list(key), "left"
    )
    return joined.filter(differs(mutable_cols)).select(
        *key, *map(merge_column, stored_cols), data_changed
    )


def summarize_upsert_changes(
    stored: DataFrame, updates: DataFrame, order_by: Sequence[str], n_updates: int = 0
) -> DataFrame:
    """Count the rows that `upsert` would insert and update for each sensor-day with updates.

    Pass an estimate as `n_updates` so that unmatched stored rows are only counted, not shuffled.
    """
    old, new = (
        struct(*[f"{side}.{name}" for name in CHANNELS]) for side in ("old", "new")
    )
    candidates = prefilter_by_keys(
        stored.select(*KEY, *CHANNELS), updates, KEY, n_updates
    )
    joined_updates = _join_old_and_new(candidates, updates, order_by).filter(
        isnotnull("new")
    )
    change_flags = joined_updates.select(
        *KEY,
        isnull("old").alias("is_new"),
        (isnotnull("old") & (old != new)).alias("differs"),
    )
    is_stored = isnull("is_new")
    daily_counts = (
        change_flags.unionByName(stored.select(*KEY), allowMissingColumns=True)
        .groupBy("sn", date_of())
        .agg(
            count_if(is_stored).alias("rows_before"),
            count_if("is_new").alias("rows_inserted"),
            count_if("differs").alias("rows_changed"),
            count_if(is_stored | col("is_new")).alias("rows_after"),
            count("is_new").alias("received"),
        )
    )
    return daily_counts.filter(col("received") > 0).drop("received")


def find_new_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`."""
    return incoming.join(stored, KEY, "left_anti")


def outer_join_by_key(value_cols: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Full outer join two DataFrames on the key.

    Each side becomes a struct of `value_cols`, which is null where that side lacks the key.
    """
    left, right = (
        df.select(*KEY, struct(*value_cols).alias(name)) for name, df in sides.items()
    )
    return left.join(right, KEY, "full")


def _join_old_and_new(
    stored: DataFrame, updates: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    latest = get_latest_versions(updates.select(*stored.columns, *order_by), order_by)
    return outer_join_by_key(_values(stored), old=stored, new=latest)


def _values(df: DataFrame, order_by: Sequence[str] = ()) -> list[str]:
    return [name for name in df.columns if name not in (*KEY, *order_by)]
