from unittest.mock import Mock

import pytest

from swapmill import scratch
from swapmill.session import run_in_parallel


def make_mock_session(master, checkpoint_dir):
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


def test_cluster_uses_shared_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared")
    scratch.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_mock_session("yarn", None))


def test_checkpoint_counts_rows_matching_condition(spark):
    checkpointed_df, even_count = scratch.checkpoint_and_count(
        spark.range(10), "id % 2 = 0"
    )
    assert (checkpointed_df.count(), even_count) == (10, 5)


def test_failed_parallel_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
