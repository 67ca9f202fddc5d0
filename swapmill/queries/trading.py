"""Queries on trader behaviour: routes, trading patterns, positions and realized gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import patterns, traders, transactions
from swapmill.functions.ids import format_for_display
from swapmill.sources.tables import Dataset


def trade_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-hop trades as routes from the input token to the output token."""
    return format_for_display(
        transactions.build_trade_routes(Dataset(spark, data_dir).raw_swaps)
    )


def cyclic_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that gain some token and lose none, with the profit in tokens and USD."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        patterns.find_cyclic_arbitrage(data.raw_swaps, data.tokens, data.prices)
    )


def sandwiched_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swaps sandwiched by another signer in one block, with the front-run and back-run."""
    return format_for_display(
        patterns.sandwiched_swaps(Dataset(spark, data_dir).raw_swaps)
    )


def round_trip_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely wash trades: swaps reversed by their signer in the same pool within an hour."""
    return format_for_display(
        patterns.find_round_trip_swaps(Dataset(spark, data_dir).raw_swaps)
    )


def trader_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily net flow and cumulative position per trader and token."""
    return format_for_display(
        traders.compute_trader_positions(Dataset(spark, data_dir).raw_swaps)
    )


def signer_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized gains per signer and pool, using FIFO matching of buys and sells."""
    return format_for_display(
        traders.compute_realized_gains(Dataset(spark, data_dir).raw_swaps)
    )


def signer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly signer retention, with cohorts defined by the week of the first swap."""
    return traders.compute_weekly_retention(Dataset(spark, data_dir).raw_swaps)
