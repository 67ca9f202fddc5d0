"""Ingestion of external data. Invalid records are counted or quarantined."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.labels import with_audit_timestamps
from swapmill.schemas import LABELS_CSV, LOG_KEY, RAW_SWAPS, Field, TableSpec
from swapmill.scratch import checkpoint, checkpoint_and_count
from swapmill.sources.feed import validate_swap_events, with_pool_tokens
from swapmill.sources.label_file import (
    ACCEPTED,
    LABEL_COLUMNS,
    SKIPPED,
    validate_label_lines,
)
from swapmill.sources.responses import parse_responses, explode_swaps
from swapmill.store import Store

log = logging.getLogger(__name__)

REJECTED_SWAPS = TableSpec(
    "rejected_swaps",
    (
        Field("tx_hash", "binary", required=True),
        Field("log_index", "int", required=True),
        Field("block_number", "bigint", required=True),
        Field("pool_address", "binary"),
        Field("reason", "string", required=True),
        Field("params", "string"),
    ),
    key=LOG_KEY,
)

REJECTED_LABEL_LINES = TableSpec(
    "rejected_label_lines",
    (*LABELS_CSV.fields, Field("reason", "string", required=True)),
    key=LABELS_CSV.key,
)


class UnpackedResponses(NamedTuple):
    """The swaps parsed from API responses, and the number of failed or malformed responses."""

    swaps: DataFrame
    failed: int


def unpack_responses(responses: DataFrame) -> UnpackedResponses:
    """Parse the responses once and return their swaps with the count of failed or malformed ones."""
    parsed, failed_count = checkpoint_and_count(
        parse_responses(responses), "swaps IS NULL"
    )
    log.info("passed over %d failed or broken responses", failed_count)
    return UnpackedResponses(explode_swaps(parsed), failed_count)


def load_swap_events(
    store: Store, events: DataFrame, pools: DataFrame, run_time: datetime | None = None
) -> None:
    """Insert valid swap events into the raw table and quarantine invalid ones, skipping duplicates.

    ``created_at`` is set to ``run_time``, or to the current time if it is omitted.
    """
    validated = with_pool_tokens(validate_swap_events(events), pools)
    with_rejected_params = validated.withColumn(
        "params", F.expr("IF(reason IS NULL, NULL, params)")
    )
    deduplicated = checkpoint(with_rejected_params.drop("tick").distinct())
    accepted = deduplicated.where("reason IS NULL")
    if run_time is not None:
        accepted = accepted.withColumn("created_at", F.lit(run_time))
    rejected_count = store.table(REJECTED_SWAPS).insert_new(
        deduplicated.where("reason IS NOT NULL")
    )
    inserted_count = store.table(RAW_SWAPS).insert_new(accepted)
    log.info("added %d swaps and quarantined %d", inserted_count, rejected_count)


def validate_label_file(store: Store, lines: DataFrame) -> DataFrame:
    """Return each line with its status, and overwrite the quarantine table with the rejected lines."""
    validated = checkpoint(validate_label_lines(lines))
    rejected = validated.where(~F.col("status").isin(ACCEPTED, SKIPPED))
    rejected_count = store.table(REJECTED_LABEL_LINES).replace(
        rejected.withColumnRenamed("status", "reason")
    )
    log.info("quarantined %d lines of the label file", rejected_count)
    return validated


def import_labels(store: Store, lines: DataFrame, run_time: datetime) -> int:
    """Insert labels for new addresses from the label file. Existing labels are not overwritten."""
    accepted = validate_label_file(store, lines).where(f"status = '{ACCEPTED}'")
    inserted_count = store.labels.insert_new(
        with_audit_timestamps(accepted.select(*LABEL_COLUMNS), run_time)
    )
    log.info("imported %d labels", inserted_count)
    return inserted_count
