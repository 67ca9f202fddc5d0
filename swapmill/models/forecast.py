"""Forecast hourly swap counts to distinguish a stalled indexer from low activity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.times import hours_between, utc_hour
from swapmill.models.training import ModelResult, log_and_build_result
from swapmill.operators.swaps import filter_target_pools
from swapmill.scratch import checkpoint

HISTORY_DAYS = 30
HORIZON_DAYS = 7

# Half-life of the exponential decay weights used to estimate a pool's level.
HALF_LIFE_HOURS = 10 * 24

# Seasonal cycles shared by all pools, with the pseudo-count of swaps added to each period.
# This smoothing keeps a period's factor near 1 until there is enough real data.
_SEASONAL_PRIORS = {"hour": 30, "weekday": 100}


def forecast_swaps(swaps: DataFrame, pools: DataFrame, start: datetime) -> ModelResult:
    """Return hourly forecast and actual swap counts per target pool for the week from ``start``.

    The forecast is the pool's recent level multiplied by hour-of-day and day-of-week factors,
    all fitted on the 30 days before ``start``. The metrics are the mean squared error of the
    forecast and of a baseline that predicts each pool's historical mean.
    """
    hourly_counts = checkpoint(_hourly_counts(swaps, pools, start))
    is_history = "hours_ahead < 0"
    seasonal = hourly_counts.withColumn("season", F.lit(1.0))
    for cycle, prior_swaps in _SEASONAL_PRIORS.items():
        factors = _compute_seasonal_factors(
            hourly_counts.where(is_history), cycle, prior_swaps
        )
        # A cycle has at most 24 periods, so its factors are always small enough to broadcast.
        seasonal = seasonal.join(F.broadcast(factors), cycle)
        seasonal = seasonal.withColumn("season", F.expr("season * factor")).drop(
            "factor"
        )

    pool_window = Window.partitionBy("pool_address")
    decay_weight = f"IF({is_history}, pow(2, hours_ahead / {HALF_LIFE_HOURS}), 0)"
    observed, expected = (
        F.expr(f"sum({decay_weight} * {x})").over(pool_window)
        for x in ("actual_swaps", "season")
    )
    forecasts = checkpoint(
        seasonal.withColumns(
            {
                "forecast_swaps": F.bround(F.col("season") * observed / expected, 6),
                "baseline": F.expr(f"avg(IF({is_history}, actual_swaps, NULL))").over(
                    pool_window
                ),
            }
        ).where(f"NOT {is_history}")
    )
    errors = forecasts.selectExpr(
        "avg(pow(actual_swaps - forecast_swaps, 2)) AS forecast_error",
        "avg(pow(actual_swaps - baseline, 2)) AS baseline_error",
    )
    predictions = forecasts.select(
        "pool_address", "hour_start", "actual_swaps", "forecast_swaps"
    )
    return log_and_build_result("swap forecast", predictions, errors.first().asDict())


def _hourly_counts(swaps: DataFrame, pools: DataFrame, start: datetime) -> DataFrame:
    """Count swaps per target pool and hour over the history and horizon, filling gaps with 0."""
    history_start = start - timedelta(days=HISTORY_DAYS)
    horizon_end = start + timedelta(days=HORIZON_DAYS)
    counts = (
        filter_target_pools(swaps, pools)
        .where(
            (F.col("block_time") >= history_start) & (F.col("block_time") < horizon_end)
        )
        .groupBy("pool_address", utc_hour("block_time").alias("hour_start"))
        .agg(F.expr("count(*) AS actual_swaps"))
    )
    one_hour = timedelta(hours=1)
    hour_start = F.explode(
        F.sequence(F.lit(history_start), F.lit(horizon_end - one_hour), F.lit(one_hour))
    )
    calendar = pools.where("is_target").select(
        "pool_address", hour_start.alias("hour_start")
    )
    return (
        calendar.join(counts, ["pool_address", "hour_start"], "left")
        .fillna(0, "actual_swaps")
        .withColumns(
            {cycle: F.expr(f"{cycle}(hour_start)") for cycle in _SEASONAL_PRIORS}
        )
        .withColumn("hours_ahead", hours_between(F.lit(start), "hour_start"))
    )


def _compute_seasonal_factors(
    history: DataFrame, cycle: str, prior_swaps: int
) -> DataFrame:
    """Return the smoothed ratio of each period's swap rate to the average across the cycle."""
    periods = history.groupBy(cycle).agg(
        F.expr("sum(actual_swaps) AS swaps"), F.expr("count(*) AS hours")
    )
    expected_swaps = "hours * sum(swaps) OVER () / sum(hours) OVER ()"
    return periods.selectExpr(
        cycle, f"(swaps + {prior_swaps}) / ({expected_swaps} + {prior_swaps}) AS factor"
    )
