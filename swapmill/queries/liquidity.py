"""Queries over the feed's pool launch and liquidity events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import liquidity, positions, provider_returns
from swapmill.analytics.pools import summarize_launch_activity
from swapmill.functions.ids import format_for_display
from swapmill.queries.common import FEED_SCOPE
from swapmill.sources.feed import extract_initialized_pools, liquidity_changes
from swapmill.sources.tables import Dataset


def new_pool_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools initialized in the feed and how quickly each attracted swaps."""
    data = Dataset(spark, data_dir)
    launches = extract_initialized_pools(FEED_SCOPE.select(data.pool_events))
    return format_for_display(
        summarize_launch_activity(launches, data.pools, data.raw_swaps)
    )


def liquidity_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the available liquidity per pool and price tick."""
    changes = liquidity_changes(FEED_SCOPE.select(Dataset(spark, data_dir).pool_events))
    return format_for_display(liquidity.compute_liquidity_depth(changes))


def just_in_time_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find liquidity added just before swaps and withdrawn right after, within the same block."""
    data = Dataset(spark, data_dir)
    changes = liquidity_changes(FEED_SCOPE.select(data.pool_events))
    return format_for_display(
        liquidity.find_just_in_time_liquidity(changes, data.raw_swaps)
    )


def liquidity_provider_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's fees and return versus holding, and report the estimates' reliability."""
    data = Dataset(spark, data_dir)
    events = FEED_SCOPE.select(data.pool_events)
    return format_for_display(
        provider_returns.compute_provider_returns(
            events, data.pools, data.tokens, data.prices
        )
    )


def reconcile_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each swap, whether the known positions sum to the pool's reported liquidity."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        positions.reconcile_liquidity(data.liquidity_changes, data.swap_states)
    )


def pool_value_locked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily value locked and fees for each listed pool's known positions, including inactive days."""
    data = Dataset(spark, data_dir)
    events = data.liquidity_changes, data.swap_states
    return format_for_display(
        positions.compute_value_locked(*events, data.pools, data.tokens, data.prices)
    )


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's fees and return versus holding, using pool-reported fees and liquidity."""
    data = Dataset(spark, data_dir)
    events = data.liquidity_changes, data.swap_states
    return format_for_display(
        provider_returns.compute_position_returns(
            *events, data.pools, data.tokens, data.prices
        )
    )
