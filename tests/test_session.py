"""Tests for intermediate output directories and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortlift.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    resolve_output_dir,
    get_shared_dir,
)


def create_stub_session(master, conf):
    """Return a mock SparkSession with only a master URL and configuration."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_default_output_dirs_are_unique_and_under_checkpoint_dir():
    spark = create_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/cohortlift-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(create_stub_session(master, {}))


def test_local_mode_falls_back_to_temp_dir():
    spark = create_stub_session("local[2]", {})
    get_shared_dir(spark)
    assert Path(spark.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_concurrent_actions_preserve_order_and_local_properties_and_propagate_errors(
    spark,
):
    context = spark.sparkContext
    context.setLocalProperty("cohortlift.test", "inherited")
    assert run_concurrently(
        spark.range(3).count, lambda: context.getLocalProperty("cohortlift.test")
    ) == [3, "inherited"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark.range(3).count, lambda: 1 / 0)
