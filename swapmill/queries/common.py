"""Shared constants and setup helpers for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from swapmill import schemas
from swapmill.operators.enrich import build_facts, select_fact_swaps, with_labels
from swapmill.operators.text_enrich import enrich_text_swaps
from swapmill.plans.refresh import insert_new_facts
from swapmill.plans.setup import register_existing_tables
from swapmill.schemas import TableSpec
from swapmill.scratch import new_scratch_path
from swapmill.sources.feed import FeedScope
from swapmill.sources.label_file import get_accepted_labels
from swapmill.sources.responses import parse_responses, explode_swaps
from swapmill.sources.tables import Dataset
from swapmill.store import Store

# The nightly run that the queries report on, plus an earlier run for queries that need history.
RUN_TIME = datetime(2024, 1, 31, 2, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()
EARLIER_RUN_TIME = datetime(2024, 1, 16, 2, tzinfo=UTC)

# The chain, pool contract and start block to index.
FEED_SCOPE = FeedScope(chain_id=130, contract=b"\xa1" * 20, start_block=1_000_000)

# Lookup tables used to enrich swaps.
LOOKUP_TABLES = (schemas.TX_GAS, schemas.TOKEN_PRICES, schemas.ADDRESS_LABELS)


def scratch_store(data: Dataset, *tables: TableSpec) -> Store:
    """Create a store in the shared scratch directory, seeded with the given dataset tables."""
    return register_existing_tables(
        Store(data.spark, new_scratch_path(data.spark, "store")), data, *tables
    )


def target_swaps(data: Dataset) -> DataFrame:
    """Return the unenriched fact rows, so that each query can apply only the enrichment it needs."""
    return select_fact_swaps(data.raw_swaps, data.pools)


def labelled_swaps(data: Dataset) -> DataFrame:
    """Return target-pool swaps enriched with trader labels."""
    return with_labels(target_swaps(data), data.labels)


def build_all_facts(data: Dataset) -> DataFrame:
    """Build the facts for the whole dataset in a single run."""
    return build_facts(data.raw_swaps, data.pools, data.gas, data.prices, data.labels)


def build_manual_export_rows(data: Dataset) -> DataFrame:
    """Build the manual export's rows without sorting or writing them."""
    swaps = explode_swaps(parse_responses(data.responses))
    return enrich_text_swaps(
        swaps, data.gas, data.tokens, get_accepted_labels(data.label_lines)
    )


def build_store_after_two_runs(data: Dataset) -> Store:
    """Build a store with facts from the earlier run (using point-in-time data) and the latest run."""
    store = scratch_store(data, schemas.RAW_SWAPS, *LOOKUP_TABLES)
    insert_new_facts(store, data.pools, EARLIER_RUN_TIME, as_it_stood=True)
    insert_new_facts(store, data.pools, RUN_TIME)
    return store


def read_stored_facts(store: Store) -> DataFrame:
    """Read the 15 exported columns of a store's fact table."""
    return store.facts.read().drop("created_at")
