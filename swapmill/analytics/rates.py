"""Exchange rate analytics: OHLC candles, outliers, cross-pool comparisons and markouts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.analytics.volume import build_volume_aggregates
from swapmill.functions.times import seconds_between, utc_hour
from swapmill.operators.ordered import Ordering
from swapmill.operators.ranking import exact_quantiles
from swapmill.operators.swaps import SWAP_ORDER, with_block_date, with_rate
from swapmill.scratch import prepare_lookup_table

# Lower and upper bounds for a market rate, as multiples of the daily median.
MARKET_BAND = (0.8, 1.25)

# Minimum number of swaps for a pool's daily median to be meaningful.
MIN_SWAPS_FOR_MEDIAN = 5

MARKOUT_SECONDS = 300


def build_hourly_candles(swaps: DataFrame) -> DataFrame:
    """Compute the open, high, low, close and volume-weighted mean rate per pool and hour."""
    sort_key = F.struct(*SWAP_ORDER)
    candles = (
        with_rate(swaps)
        .groupBy("pool_address", utc_hour("block_time").alias("hour_start"))
        .agg(
            F.min_by("rate", sort_key).alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", sort_key).alias("close_rate"),
            *build_volume_aggregates(),
        )
    )
    return candles.selectExpr(
        "* EXCEPT (swaps, volume0, volume1)",
        "double(volume1) / double(volume0) AS mean_rate",
        "swaps",
        "volume0",
        "volume1",
    )


def find_off_market_swaps(
    swaps: DataFrame, band: tuple[float, float] = MARKET_BAND
) -> DataFrame:
    """Return swaps whose rate, as a multiple of the pool's exact daily median, is outside ``band``."""
    pool_day_key = ["pool_address", "block_date"]
    rates = with_block_date(with_rate(swaps))
    medians = exact_quantiles(
        rates, pool_day_key, "rate", {"median_rate": Fraction(1, 2)}
    )
    joined = rates.join(
        prepare_lookup_table(medians.where(f"n >= {MIN_SWAPS_FOR_MEDIAN}")),
        pool_day_key,
    )
    return joined.selectExpr(
        "tx_hash",
        "log_index",
        *pool_day_key,
        "rate",
        "median_rate",
        "rate / median_rate AS rate_ratio",
    ).where(~F.col("rate_ratio").between(*band))


def compute_hooked_static_rate_gap(facts: DataFrame, pools: DataFrame) -> DataFrame:
    """Compare each hooked-pool swap's rate with the preceding static-pool rate for the same pair."""
    hook_flags = pools.selectExpr("pool_address", "hooks IS NOT NULL AS hooked")
    pair_key = ["token0", "token1"]
    rates = with_rate(facts).select("pool_address", *pair_key, *SWAP_ORDER, "rate")
    rates, ordering = Ordering.by_range(
        rates.join(hook_flags, "pool_address"), pair_key, SWAP_ORDER
    )
    with_static_rate = ordering.last_seen(
        rates, static="IF(hooked, NULL, struct(rate, block_time))"
    )
    return with_static_rate.where("hooked").select(
        "tx_hash",
        "log_index",
        "pool_address",
        "rate",
        F.expr("static.rate AS static_rate"),
        F.expr("rate / static.rate AS rate_ratio"),
        seconds_between("static.block_time", "block_time").alias("age_seconds"),
    )


def compute_markouts(facts: DataFrame, seconds: int = MARKOUT_SECONDS) -> DataFrame:
    """Compute markouts per pool and flow source against the pool's first rate ``seconds`` later.

    An outcome above 1 means the price moved in the trader's favor. This is a forward as-of join:
    each swap's timestamp is shifted by ``seconds`` and matched to the next quote.
    """
    rates = with_rate(facts)
    quotes = (
        rates.groupBy("pool_address", "block_time")
        .agg(F.expr("min_by(rate, struct(log_index, tx_hash)) AS quote"))
        .withColumn("is_quote", F.lit(True))
    )
    # An outcome is later_rate / rate for a buy and rate / later_rate for a sell, so swaps with the
    # same timestamp can be pre-aggregated.
    markout_time = F.expr(f"block_time + INTERVAL {seconds} SECONDS AS block_time")
    shifted_swaps = (
        rates.groupBy("pool_address", "flow_source", markout_time)
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("sum(IF(amount0 < 0, 1 / rate, 0)) AS bought"),
            F.expr("sum(IF(amount0 < 0, 0, rate)) AS sold"),
        )
        .withColumn("is_quote", F.lit(False))
    )
    timeline, ordering = Ordering.by_range(
        shifted_swaps.unionByName(quotes, allowMissingColumns=True),
        ["pool_address"],
        ["block_time", "is_quote"],
    )
    reverse_ordering = ordering.reversed()
    marked_sql = "sum(IF(later_rate IS NULL, 0, swaps))"
    return (
        reverse_ordering.last_seen(timeline, later_rate="quote")
        .where("NOT is_quote")
        .groupBy("pool_address", "flow_source")
        .agg(
            F.expr("sum(swaps) AS swaps"),
            F.expr(f"{marked_sql} AS marked_swaps"),
            F.expr(
                f"try_divide(sum(later_rate * bought + sold / later_rate), {marked_sql}) AS mean_outcome"
            ),
        )
    )
