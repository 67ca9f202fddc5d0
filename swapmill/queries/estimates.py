"""Queries that return estimates from sketches or models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import sketches
from swapmill.functions.ids import format_for_display
from swapmill.functions.times import utc_midnight
from swapmill.models.anomalies import score_transactions
from swapmill.models.flow import classify_senders
from swapmill.models.forecast import HORIZON_DAYS, forecast_swaps
from swapmill.models.gas import predict_gas
from swapmill.models.segments import segment_signers
from swapmill.plans.summaries import refresh_signer_sketches
from swapmill.queries.common import (
    RUN_DATE,
    labelled_swaps,
    scratch_store,
    target_swaps,
)
from swapmill.schemas import RAW_SWAPS
from swapmill.sources.tables import Dataset


def approx_daily_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct signer and transaction counts per day and pool."""
    return format_for_display(
        sketches.estimate_daily_signers(Dataset(spark, data_dir).raw_swaps)
    )


def approx_rolling_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly distinct signers per target pool from stored daily sketches."""
    data = Dataset(spark, data_dir)
    sketch_table = refresh_signer_sketches(scratch_store(data, RAW_SWAPS), data.pools)
    return format_for_display(sketches.estimate_rolling_signers(sketch_table.read()))


def approx_swap_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD swap size quantiles per target pool and flow source."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        sketches.estimate_swap_size_quantiles(
            labelled_swaps(data), data.tokens, data.prices
        )
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routers and bots that send at least 1% of all swaps, with approximate counts."""
    return format_for_display(
        sketches.find_frequent_senders(Dataset(spark, data_dir).raw_swaps)
    )


def approx_pool_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the signer intersection and union for each pair of target pools."""
    return format_for_display(
        sketches.estimate_signer_overlap(target_swaps(Dataset(spark, data_dir)))
    )


def predict_missing_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's gas from its swaps, alongside the actual value where available."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        predict_gas(data.raw_swaps, data.gas, data.pools, data.labels).rows
    )


def classify_flow_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sender's flow source with a model trained on labelled senders' trading behaviour."""
    data = Dataset(spark, data_dir)
    return format_for_display(classify_senders(data.raw_swaps, data.labels).rows)


def signer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group signers into five segments by the amount and breadth of their trading."""
    data = Dataset(spark, data_dir)
    return format_for_display(segment_signers(scratch_store(data), data.raw_swaps))


def forecast_pool_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target pool's hourly swap counts for the last week with an out-of-sample forecast."""
    data = Dataset(spark, data_dir)
    forecast_start = utc_midnight(RUN_DATE - timedelta(days=HORIZON_DAYS))
    return format_for_display(
        forecast_swaps(data.raw_swaps, data.pools, forecast_start).rows
    )


def swap_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction from its size, rate, route and gas."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        score_transactions(
            data.raw_swaps, data.gas, data.tokens, data.prices, data.labels
        )
    )
