"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.functions.ids import format_for_display
from swapmill.queries.common import (
    FEED_SCOPE,
    LOOKUP_TABLES,
    RUN_TIME,
    scratch_store,
    read_stored_facts,
)
from swapmill.schemas import (
    ACCOUNT_CODE,
    ADDRESS_LABELS,
    POOL_EVENTS,
    RAW_SWAPS,
    RECEIPTS,
    TXS,
)
from swapmill.sources.tables import Dataset
from swapmill.streaming import feed, lookups, swaps


def stream_index_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index valid, deduplicated target-pool swaps from the chain feed into the raw swap table."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    table = feed.index_swaps(store, data.path(POOL_EVENTS), FEED_SCOPE, data.pools)
    return format_for_display(table.read().drop("created_at"))


def stream_route_pool_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route target-pool events to one table per event type and return the routed events."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    return format_for_display(
        feed.route_events(store, data.path(POOL_EVENTS), FEED_SCOPE, data.pools)
    )


def stream_pool_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's current state: swap count, net token flows, and latest time and tick."""
    data = Dataset(spark, data_dir)
    state = feed.track_pool_state(
        scratch_store(data), data.path(POOL_EVENTS), FEED_SCOPE
    ).read()
    latest_exprs = ["latest.block_time AS last_time", "latest.tick AS last_tick"]
    return format_for_display(state.selectExpr("* EXCEPT (latest)", *latest_exprs))


def stream_liquidity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current liquidity of each position."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    return format_for_display(
        feed.track_liquidity(store, data.path(POOL_EVENTS), FEED_SCOPE).read()
    )


def stream_refresh_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally as swaps arrive, replacing the nightly rescan."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, *LOOKUP_TABLES)
    swaps.refresh_facts(store, data.path(RAW_SWAPS), data.pools)
    return format_for_display(read_stored_facts(store))


def stream_hourly_pool_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly swap counts and volume per pool, updated for late-arriving swaps."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    table = swaps.track_hourly_volume(
        store, data.path(RAW_SWAPS), data.tokens, data.prices
    )
    return format_for_display(table.read())


def stream_pool_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of more than 24 hours in which a pool had no swaps, including ongoing ones."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        swaps.track_pool_inactivity(
            scratch_store(data), data.path(RAW_SWAPS), RUN_TIME
        ).read()
    )


def stream_signer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each signer's swaps, starting a new session after a gap of over 30 minutes."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        swaps.track_sessions(scratch_store(data), data.path(RAW_SWAPS)).read()
    )


def stream_match_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gas table by joining receipt and transaction lookups that arrive in any order."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    return format_for_display(
        lookups.join_gas_lookups(store, data.path(RECEIPTS), data.path(TXS)).read()
    )


def stream_label_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert address labels as bytecode lookups arrive and return the label table."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, ADDRESS_LABELS)
    return format_for_display(
        lookups.upsert_labels(store, data.path(ACCOUNT_CODE), RUN_TIME).read()
    )
