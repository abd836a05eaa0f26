"""Tests for scratch paths and running Spark actions in parallel."""

from types import SimpleNamespace

import pytest

from hazeline.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    new_scratch_path,
    get_shared_folder,
)


def test_scratch_paths_are_unique_and_under_configured_folder(spark):
    first = new_scratch_path(spark)
    second = new_scratch_path(spark)
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
