"""Test skew handling and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from hazeline.llm.frames import intermediates, skew_aware_join, materialize


@pytest.fixture
def skewed(spark, spark_conf):
    """Return a DataFrame skewed on key 0, with broadcast joins off and low AQE skew thresholds."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, id, 0) AS key", "id"
    )


def test_skew_join_splits_hot_key_when_followed_by_aggregation_on_join_key(skewed):
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), "key")
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    aggregated_df = grouped.agg(
        collect_set("task").alias("tasks"), F.sum("id").alias("ids")
    )
    hot_key_row = materialize(aggregated_df).filter("key = 0").first()
    assert len(hot_key_row.tasks) > 1
    assert hot_key_row.ids == sum(n for n in range(20_000) if n % 100)


def test_intermediates_deletes_tables_and_restores_config(spark):
    original_value = spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
    with intermediates(spark) as write_intermediate:
        intermediate_df = write_intermediate(spark.range(10))
        result_df = materialize(intermediate_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 10
    assert (
        spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == original_value
    )
