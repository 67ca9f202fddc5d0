"""Queries for USD prices and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import networks, rates
from swapmill.functions.ids import format_for_display
from swapmill.operators.prices import with_last_known_prices
from swapmill.plans.summaries import refresh_combined_prices, refresh_implied_prices
from swapmill.queries.common import (
    RUN_DATE,
    labelled_swaps,
    scratch_store,
    target_swaps,
)
from swapmill.schemas import LOG_KEY, RAW_SWAPS
from swapmill.sources.tables import Dataset


def swap_implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily USD token prices from swaps against tokens that have a feed price."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS)
    return format_for_display(
        refresh_implied_prices(store, data.tokens, data.prices).read()
    )


def combine_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per token for each of the last 30 days, from the feed, swaps or token list."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS)
    return format_for_display(
        refresh_combined_prices(store, data.tokens, data.prices, RUN_DATE).read()
    )


def carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's forward-filled prices and their ages, so that feed gaps do not yield zero prices."""
    data = Dataset(spark, data_dir)
    priced_swaps = with_last_known_prices(target_swaps(data), data.prices)
    price_columns = ["price0_usd", "price0_age_days", "price1_usd", "price1_age_days"]
    return format_for_display(priced_swaps.select(*LOG_KEY, *price_columns))


def propagate_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate prices through each day's swap graph from priced tokens to tokens without a feed."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        networks.propagate_prices(data.raw_swaps, data.tokens, data.prices)
    )


def pool_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly exchange rate candles (open, high, low, close and volume) for each pool."""
    return format_for_display(
        rates.build_hourly_candles(Dataset(spark, data_dir).raw_swaps)
    )


def hooked_static_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hooked-pool swap's rate with the last rate in a static pool for the same pair."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        rates.compute_hooked_static_rate_gap(target_swaps(data), data.pools)
    )


def swap_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute markouts to show which flow sources trade ahead of price moves."""
    return format_for_display(
        rates.compute_markouts(labelled_swaps(Dataset(spark, data_dir)))
    )


def off_market_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swaps executed far from their pool's daily median rate."""
    return format_for_display(
        rates.find_off_market_swaps(Dataset(spark, data_dir).raw_swaps)
    )
