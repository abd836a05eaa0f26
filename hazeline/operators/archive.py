"""Archive eligibility, write planning and reconciliation against the store."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_format,
    isnotnull,
    isnull,
    lit,
    when,
)

from hazeline.config import DEFAULTS, Settings
from hazeline.functions.stats import parity
from hazeline.functions.times import date_of
from hazeline.operators.merge import outer_join_by_key
from hazeline.schemas import KEY

WRITE, REPLACE = "write", "replace"


def day_inventory(
    spans: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet-wide row count, last reading time and archive eligibility per UTC date.

    Readings that end early indicate a collector outage. Such days are ineligible, so that partial
    data is not archived as complete.
    """
    days = spans.groupBy(date_of("last_obs")).agg(
        F.sum("n_obs").alias("n_rows"),
        date_format(F.max("last_obs"), "HH:mm:ss").alias("last_time"),
    )
    is_complete = col("last_time") >= f"{settings.day_complete_from:%H:%M:%S}"
    return days.withColumns(
        {
            "eligible": is_complete & (col("obs_date") < today),
            "eligible_with_today": is_complete,
        }
    )


def plan_archive(
    inventory: DataFrame, archived: DataFrame, today: date, include_today: bool = False
) -> DataFrame:
    """Choose whether to write, replace or skip each date returned by `day_inventory`.

    `archived` has one row per date with archive files; its `n_rows` is null if they are unreadable.
    """
    archived_counts = archived.select(
        "obs_date", col("n_rows").alias("rows_before"), lit(True).alias("listed")
    )
    action = (
        when((col("obs_date") >= today) & lit(not include_today), "skip_open")
        .when(~col("eligible_with_today"), "skip_incomplete")
        .when(isnull("listed"), WRITE)
        .when(col("rows_before") >= col("store_rows"), "skip_present")
        .otherwise(REPLACE)
    )
    return (
        inventory.withColumnRenamed("n_rows", "store_rows")
        .join(archived_counts, "obs_date", "left")
        .select(
            "obs_date", "store_rows", "last_time", "rows_before", action.alias("action")
        )
    )


def archive_drift(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Count revised, store-only and archive-only keys for each date present on both sides."""
    daily_counts = (
        outer_join_by_key(_measurement_columns(stored), store=stored, archive=archived)
        .groupBy(date_of())
        .agg(
            count_if(col("store") != col("archive")).alias("revised_rows"),
            count_if(isnull("archive")).alias("added_rows"),
            count_if(isnull("store")).alias("kept_rows"),
            ((count("store") > 0) & (count("archive") > 0)).alias("on_both_sides"),
        )
    )
    return daily_counts.filter("on_both_sides").drop("on_both_sides")


def archive_parity(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Report comparison counts, null mismatches and max absolute difference per date and field."""
    fields = _measurement_columns(stored)
    is_matched = isnotnull("store") & isnotnull("archive")

    def compare_field(name: str) -> Column:
        matched_values = (
            when(is_matched, col(side)[name]) for side in ("store", "archive")
        )
        return parity(*matched_values).dropFields("mean_diff").alias(name)

    daily_stats = (
        outer_join_by_key(fields, store=stored, archive=archived)
        .groupBy(date_of())
        .agg(
            count_if(is_matched).alias("n_matched"),
            count_if(~is_matched).alias("n_unmatched"),
            *map(compare_field, fields),
        )
        .filter(col("n_matched") > 0)
    )
    return daily_stats.unpivot(
        ["obs_date", "n_matched", "n_unmatched"], fields, "field", "parity"
    ).select(
        "obs_date",
        "field",
        "n_matched",
        "parity.n_compared",
        col("parity.only_right").alias("null_in_store"),
        col("parity.only_left").alias("null_in_archive"),
        "parity.max_abs_diff",
        "n_unmatched",
    )


def recovery_report(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count the keys that rebuilding the store would lose or add, per date."""
    in_store = col("in_store")
    key_presence = (
        stored.select(*KEY, lit(True).alias("in_store"))
        .unionByName(rebuilt.select(*KEY, lit(False).alias("in_store")))
        .groupBy(KEY)
        .agg(bool_or(in_store).alias("stored"), bool_or(~in_store).alias("rebuilt"))
    )
    daily_counts = key_presence.groupBy(date_of()).agg(
        count_if("stored").alias("store_keys"),
        count_if("rebuilt").alias("rebuilt_keys"),
        count_if(~col("rebuilt")).alias("lost_keys"),
        count_if(~col("stored")).alias("extra_keys"),
    )
    return daily_counts.withColumn("recoverable", col("lost_keys") == 0)


def _measurement_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (*KEY, "ingested_at")]
