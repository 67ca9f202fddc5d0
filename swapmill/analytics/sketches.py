"""Approximate aggregations using bounded-size, mergeable sketches, for when exact counts are too costly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.operators.ranking import number_rows
from swapmill.operators.swaps import with_block_date, with_usd_volume
from swapmill.scratch import checkpoint

# Distinct-count sketches use 2^14 buckets, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of its group's rows.
QUANTILE_ACCURACY = 2000

# Capacity of the frequent-sender sketch. Keeps the count error below 0.1% of all swaps.
MAX_TRACKED_SENDERS = 3000

# Number of intermediate groups that per-task frequent-sender sketches merge into before the final merge.
_NUM_MERGE_GROUPS = 256


def _build_hll_sketch(col_name: str) -> Column:
    return F.hll_sketch_agg(col_name, HLL_LG_CONFIG_K)


def estimate_daily_signers(swaps: DataFrame) -> DataFrame:
    """Count swaps exactly and estimate distinct signers and transactions per day and pool."""
    return (
        with_block_date(swaps)
        .groupBy("block_date", "pool_address")
        .agg(
            F.expr("count(*) AS swaps"),
            F.hll_sketch_estimate(_build_hll_sketch("origin")).alias("signers"),
            F.hll_sketch_estimate(_build_hll_sketch("tx_hash")).alias("transactions"),
        )
    )


def build_signer_sketches(swaps: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``signers`` per pool and day, at most 16 KB each."""
    by_pool_day = with_block_date(swaps).groupBy("pool_address", "block_date")
    return by_pool_day.agg(_build_hll_sketch("origin").alias("signers"))


def estimate_rolling_signers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct signers over each trailing window, for every pool and day with a sketch."""
    exploded = sketches.withColumn(
        "age", F.expr(f"explode(sequence(0, {max(window_days) - 1}))")
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, signers, NULL)))"
        ).alias(f"signers_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(
            "pool_address", F.expr("date_add(block_date, age) AS block_date")
        )
        .agg(F.expr("min(age) = 0 AS sketched"), *estimates)
        .where("sketched")
        .drop("sketched")
    )


def estimate_swap_size_quantiles(
    facts: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile swap size in USD per pool and flow source."""
    quantiles = F.percentile_approx("volume_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_usd_volume(facts, tokens, prices)
        .where("volume_usd > 0")
        .groupBy("pool_address", "flow_source")
        .agg(F.expr("count(*) AS swaps"), quantiles.alias("at"))
        .selectExpr(
            "* EXCEPT (at)", "at[0] AS p50_usd", "at[1] AS p90_usd", "at[2] AS p99_usd"
        )
    )


def find_frequent_senders(swaps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return senders with at least ``min_share`` of all swaps. May include some just below it.

    Builds a frequent-items sketch per task in a single scan, avoiding a shuffle by sender.
    """
    sketches = swaps.groupBy(F.expr(f"spark_partition_id() % {_NUM_MERGE_GROUPS}")).agg(
        F.expr(
            f"approx_top_k_accumulate(hex(sender), {MAX_TRACKED_SENDERS}) AS sketch"
        ),
        F.expr("count(*) AS swaps"),
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SENDERS}) AS sketch"),
        F.expr("sum(swaps) AS total_swaps"),
    )
    # Lower the threshold to allow for sketch error, so that no heavy hitter is missed.
    threshold = 0.75 * min_share
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_SENDERS}))", "total_swaps"
    )
    return candidates.where(f"count >= {threshold} * total_swaps").selectExpr(
        "unhex(item) AS sender", "count AS swaps", "total_swaps"
    )


def estimate_signer_overlap(swaps: DataFrame) -> DataFrame:
    """Estimate the signer intersection and union sizes for every pair of pools in ``swaps``.

    The output has one row per pair, so this is intended for the short list of target pools. Each
    pool is first aggregated to one theta sketch; individual signers are never joined or shuffled.
    """
    sketches = checkpoint(
        swaps.where("origin IS NOT NULL")
        .groupBy("pool_address")
        .agg(F.expr(f"theta_sketch_agg(origin, {HLL_LG_CONFIG_K}) AS sketch"))
    )
    ranked_pools = number_rows(sketches.select("pool_address"), [], ["pool_address"])
    right_pools = ranked_pools.where("place > 1").selectExpr(
        "pool_address AS pool_b", "explode(sequence(1, place - 1)) AS place"
    )
    pairs = right_pools.join(ranked_pools.toDF("pool_a", "place"), "place")
    joined = pairs.join(sketches.toDF("pool_a", "a"), "pool_a").join(
        sketches.toDF("pool_b", "b"), "pool_b"
    )
    union_size_sql = f"theta_sketch_estimate(theta_union(a, b, {HLL_LG_CONFIG_K}))"
    return joined.selectExpr(
        "pool_a",
        "pool_b",
        f"least(theta_sketch_estimate(theta_intersection(a, b)), {union_size_sql}) AS shared_signers",
        f"{union_size_sql} AS either_signers",
    )
