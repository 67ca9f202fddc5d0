"""Shared model utilities: train/test split, deterministic partitioning and metric logging."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.functions.ids import last_byte

log = logging.getLogger(__name__)

IS_TRAIN = "subset = 'train'"
IS_TEST = "subset = 'test'"

SEED = 1

# One in this many labelled rows is held out for testing.
_HOLDOUT_MODULUS = 5

_TRAINING_ROWS_PER_TASK = 200_000


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    metrics: dict[str, float | None]


def subset(id_col: str, label_col: str, unknown: str) -> Column:
    """Assign 'train' or 'test' by the last byte of ``id_col``, or ``unknown`` if the label is null."""
    is_test = last_byte(id_col) % _HOLDOUT_MODULUS == 0
    return F.when(F.isnull(label_col), unknown).when(is_test, "test").otherwise("train")


def repartition_deterministically(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort by ``key_cols`` so that seeded training is reproducible."""
    num_partitions = row_count // _TRAINING_ROWS_PER_TASK + 1
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def log_and_build_result(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> ModelResult:
    """Log a model's metrics and return them with its predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    return ModelResult(predictions, metrics)
