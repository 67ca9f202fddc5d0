"""Standard report queries for pools, volume, traders and gas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import pools, traders, transactions, volume
from swapmill.functions.ids import format_for_display
from swapmill.functions.times import window_start_date
from swapmill.operators.enrich import (
    build_latest_facts,
    with_gas,
    with_hop_index,
    with_labels,
    with_prices,
)
from swapmill.operators.prices import PRICE_HISTORY_DAYS
from swapmill.operators.swaps import filter_target_pools, since
from swapmill.queries.common import (
    EARLIER_RUN_TIME,
    RUN_DATE,
    labelled_swaps,
    target_swaps,
)
from swapmill.sources.tables import Dataset

RECENT_SWAPS_PER_POOL = 20
REPORT_ROW_LIMIT = 100
LARGEST_TRANSACTIONS_LIMIT = 5


def pool_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed pool with its token pair, fee, and all-time swap count and USD volume."""
    data = Dataset(spark, data_dir)
    nested = pools.build_pool_metadata(
        data.pools, data.tokens, data.raw_swaps, data.prices
    )
    return format_for_display(pools.flatten_tokens(nested))


def recent_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent raw swaps per pool."""
    return format_for_display(
        pools.get_recent_swaps(
            Dataset(spark, data_dir).raw_swaps, RECENT_SWAPS_PER_POOL
        )
    )


def target_pool_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw swaps in the target pools."""
    data = Dataset(spark, data_dir)
    swaps = filter_target_pools(data.raw_swaps, data.pools)
    return format_for_display(
        swaps.select(
            "tx_hash", "block_time", "pool_address", "amount0", "amount1", "sender"
        )
    )


def enriched_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent fact rows with all 15 columns."""
    data = Dataset(spark, data_dir)
    lookups = data.gas, data.prices, data.labels
    return format_for_display(
        build_latest_facts(target_swaps(data), *lookups, REPORT_ROW_LIMIT)
    )


def daily_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool, amounts and prices of each fact row since the earlier run's date."""
    data = Dataset(spark, data_dir)
    priced = with_prices(
        since(target_swaps(data), EARLIER_RUN_TIME.date()), data.prices
    )
    return format_for_display(
        priced.select("pool_address", "amount0", "amount1", "price0_usd", "price1_usd")
    )


def daily_volume_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily swap count, token volume and USD volume per target pool for the last 30 days."""
    data = Dataset(spark, data_dir)
    recent = since(target_swaps(data), window_start_date(RUN_DATE, PRICE_HISTORY_DAYS))
    return format_for_display(
        volume.compute_daily_volume(recent, data.tokens, data.prices)
    )


def hooked_vs_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hooked and static target pools by share of daily traders, volume and fees per pair."""
    data = Dataset(spark, data_dir)
    lookups = data.pools, data.tokens, data.prices, data.labels
    return format_for_display(
        volume.compare_hooked_vs_static(target_swaps(data), *lookups)
    )


def rolling_pool_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day swap count, sender count and USD volume per pool and day."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        volume.compute_rolling_volume(data.raw_swaps, data.tokens, data.prices)
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals from a cube of the fact rows over day, pool and flow source."""
    data = Dataset(spark, data_dir)
    return volume.build_volume_cube(labelled_swaps(data), data.tokens, data.prices)


def pool_trader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each pool's volume is among its largest senders."""
    return format_for_display(
        pools.compute_trader_concentration(Dataset(spark, data_dir).raw_swaps)
    )


def trader_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net amounts and swap count per trader in the target pools."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        traders.compute_trader_totals(target_swaps(data), data.labels)
    )


def top_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 traders by net flow of token0 into the target pools."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        traders.get_top_traders(target_swaps(data), data.labels, REPORT_ROW_LIMIT)
    )


def flow_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count swaps and contract swaps per flow source in the fact rows, largest first."""
    data = Dataset(spark, data_dir)
    return traders.summarize_flow_sources(target_swaps(data), data.labels)


def top_unlabelled_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active unlabelled senders, as a backlog for label maintainers."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        traders.get_top_unlabelled_senders(
            data.raw_swaps, data.labels, REPORT_ROW_LIMIT
        )
    )


def gas_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas used, hop index and flow source of each fact row, without aggregation."""
    data = Dataset(spark, data_dir)
    facts = with_labels(
        with_gas(with_hop_index(target_swaps(data)), data.gas), data.labels
    )
    return facts.select("gas_used", "hop_index", "flow_source")


def gas_stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean gas used per flow source and hop index."""
    return transactions.summarize_gas(gas_stats_rows(spark, data_dir))


def gas_spend_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gas and fees per day and pool, counted once per transaction rather than per hop."""
    data = Dataset(spark, data_dir)
    return format_for_display(transactions.compute_gas_spend(data.raw_swaps, data.gas))


def multi_hop_txs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions with more than one swap in the target pools."""
    return format_for_display(
        transactions.find_multi_hop_transactions(target_swaps(Dataset(spark, data_dir)))
    )


def largest_tx_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops of the five transactions with the most swaps in the target pools."""
    facts = target_swaps(Dataset(spark, data_dir))
    return format_for_display(
        transactions.get_largest_transaction_hops(facts, LARGEST_TRANSACTIONS_LIMIT)
    )
