"""Store initialization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from swapmill.functions.columns import create_literal_df
from swapmill.operators.labels import with_audit_timestamps
from swapmill.schemas import AGGREGATOR, OTHER, TableSpec
from swapmill.sources.tables import Dataset
from swapmill.store import Store

# Seed labels for every new store: address, label, flow source and contract flag.
STARTER_LABELS = (
    (b"\x11" * 20, "Router A", AGGREGATOR, True),
    (b"\x22" * 20, "Router B", AGGREGATOR, True),
    (b"\x00" * 20, "Zero address", OTHER, False),
)

_STARTER_LABELS_SCHEMA = (
    "address binary, label string, flow_source string, is_contract boolean"
)


def register_existing_tables(
    store: Store, dataset: Dataset, *specs: TableSpec
) -> Store:
    """Create missing tables by registering the dataset's files in place, without copying them."""
    for spec in specs:
        store.table(spec).create(adopt=dataset.path(spec))
    return store


def init_store(
    store: Store,
    run_time: datetime,
    prices: DataFrame | None = None,
    starter_labels: Sequence[tuple[bytes, str, str, bool]] = STARTER_LABELS,
) -> None:
    """Create any missing tables, and seed the initial ``prices`` and starter labels if absent."""
    if prices is not None and not store.prices.version():
        store.prices.replace(prices)
    for table in (store.raw_swaps, store.gas, store.labels, store.facts, store.prices):
        table.create()
    starter_labels_df = create_literal_df(
        store.spark, starter_labels, _STARTER_LABELS_SCHEMA
    )
    store.labels.insert_new(with_audit_timestamps(starter_labels_df, run_time))
