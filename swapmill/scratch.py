"""Helpers for materializing intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. Only a local
session without that setting falls back to a temporary directory.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swapmill.session import is_local

# Rows of ids and numbers take about 100 bytes, so this caps a broadcast at a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, initializing it on first use."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(configured_dir or _create_temp_dir(spark))
    return context.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="swapmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute one small aggregate over it in the same job."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, aggregate.alias("value")))
    return checkpointed, observation.get["value"]


def checkpoint_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count the rows that match ``condition``."""
    return checkpoint_and_aggregate(df, F.expr(f"count_if({condition})"))


def write_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Truncate the lineage of ``df`` by writing it to Parquet, and count its rows.

    This is slightly slower than a checkpoint, but gives Spark accurate size statistics. A
    checkpoint inherits the size estimate, which grows across iterative self-joins until query
    planning takes minutes.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, "table")
    df.observe(observation, F.expr("count(*) AS rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a narrow aggregate for joining back to its large source table.

    Spark cannot estimate an aggregate's size in advance, and it cannot split a skewed join whose
    other side is still partitioned by its own aggregation. After checkpointing and counting, a
    small table is broadcast and a large one uses a shuffle join that Spark can split on skew.
    """
    return broadcast_if_small(*checkpoint_and_count(df))
