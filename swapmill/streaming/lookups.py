"""Streaming jobs for landed lookups. Each keeps the best response per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from swapmill.operators.gas import (
    merge_gas_lookups,
    first_answers,
    parse_successful_lookups,
)
from swapmill.operators.labels import (
    classify_code,
    code_sizes,
    contract_candidates,
    latest_code_sizes,
    build_label_updates,
    with_current_label,
)
from swapmill.schemas import ACCOUNT_CODE, FETCHED_AT, RECEIPTS, TXS, Field, TableSpec
from swapmill.scratch import checkpoint
from swapmill.store import BatchId, Store, Table
from swapmill.streaming.runner import (
    BatchHandler,
    TriggerConfig,
    Transform,
    read_stream,
    run_stream,
)

GAS_RESPONSES = TableSpec(
    "gas_answers",
    (
        Field("tx_hash", "binary", required=True),
        Field("receipt_at", "timestamp"),
        Field("gas_used", "bigint"),
        Field("transaction_at", "timestamp"),
        Field("gas_price", "bigint"),
    ),
    key=("tx_hash",),
    bucket_by=("tx_hash",),
    sort_by=("tx_hash",),
)

LIVE_GAS = TableSpec(
    "live_gas",
    (
        Field("tx_hash", "binary", required=True),
        Field("gas_used", "bigint", required=True),
        Field("gas_price", "bigint"),
        Field("completed_at", "timestamp", required=True),
    ),
    key=("tx_hash",),
    bucket_by=("tx_hash",),
    scattered_updates=True,
)

CODE_CANDIDATES = TableSpec(
    "code_candidates",
    (
        Field("address", "binary", required=True),
        Field("label", "string"),
        Field("flow_source", "string"),
        Field("created_at", "timestamp"),
        Field("had_label", "boolean", required=True),
    ),
    key=("address",),
)

CODE_RESPONSES = TableSpec(
    "code_answers",
    (
        Field("address", "binary", required=True),
        FETCHED_AT,
        Field("code_bytes", "int", required=True),
    ),
    key=("address",),
    bucket_by=("address",),
    sort_by=("address",),
)


def join_gas_lookups(
    store: Store,
    receipts_path: str,
    transactions_path: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> Table:
    """Join receipt and transaction lookups into a gas table, with no limit on the delay between them."""
    gas_table = store.table(LIVE_GAS)
    handler = _make_best_response_handler(
        store.table(GAS_RESPONSES),
        first_answers,
        lambda df: gas_table.upsert(merge_gas_lookups(df)),
    )
    receipts_df = read_stream(store.spark, receipts_path, RECEIPTS, trigger)
    transactions_df = read_stream(store.spark, transactions_path, TXS, trigger)
    run_stream(
        store,
        LIVE_GAS.name,
        parse_successful_lookups(receipts_df, transactions_df),
        handler,
        trigger,
    )
    return gas_table


def upsert_labels(
    store: Store,
    path: str,
    run_time: datetime | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> Table:
    """Classify senders from their latest bytecode response, regardless of arrival order.

    The candidates and their labels are snapshotted when the stream first starts. Every label update
    is derived from that snapshot, so a newer response can fully revert an earlier classification.
    """
    candidates_table = store.table(CODE_CANDIDATES)
    if not candidates_table.version():
        labels_df = store.labels.read()
        senders_df = contract_candidates(store.raw_swaps.read(), labels_df)
        candidates_table.replace(with_current_label(senders_df, labels_df))

    def update_labels(code_sizes_df: DataFrame) -> None:
        now = run_time or datetime.now(UTC)
        store.labels.upsert(
            build_label_updates(
                candidates_table.read(), classify_code(code_sizes_df), now
            )
        )

    handler = _make_best_response_handler(
        store.table(CODE_RESPONSES), latest_code_sizes, update_labels
    )
    lookups_df = read_stream(store.spark, path, ACCOUNT_CODE, trigger)
    run_stream(store, "label_upserts", code_sizes(lookups_df), handler, trigger)
    return store.labels


def _make_best_response_handler(
    response_log: Table,
    select_best: Transform,
    on_update: Callable[[DataFrame], object],
) -> BatchHandler:
    """Return a batch handler that calls ``on_update`` with responses that supersede all earlier ones.

    Those responses are recorded in the append-only ``response_log``. It is written last, so a batch
    replayed after a failure produces the same updates.
    """

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        updates_df = checkpoint(select_best(batch_df))
        if response_log.has_files():
            existing_df = response_log.matching(updates_df)
            updates_df = checkpoint(
                select_best(existing_df.unionByName(updates_df)).subtract(existing_df)
            )
        on_update(updates_df)
        response_log.append(updates_df)

    return process_batch
