"""Liquidity depth by tick and just-in-time (JIT) liquidity detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import negate
from swapmill.operators.ordered import Ordering
from swapmill.scratch import broadcast_if_small, checkpoint, checkpoint_and_count
from swapmill.sources.feed import POSITION_KEY


def compute_liquidity_depth(changes: DataFrame) -> DataFrame:
    """Return each tick where a pool's liquidity changes, with the active liquidity up to the next such tick."""
    tick_deltas = changes.withColumn("reversed", negate("delta")).selectExpr(
        "pool_address",
        "stack(2, tick_lower, delta, tick_upper, reversed) AS (tick, step)",
    )
    ticks = checkpoint(
        tick_deltas.groupBy("pool_address", "tick")
        .agg(F.expr("sum(step) AS net_liquidity"))
        .where("net_liquidity <> 0")
    )
    tick_ordering = Ordering.by_position(ticks, ["pool_address"], ["tick"])
    depth = tick_ordering.running_sum(ticks, active_liquidity="net_liquidity")
    return tick_ordering.following(depth, next_tick="tick").selectExpr(
        "pool_address", "tick", "next_tick", "net_liquidity", "active_liquidity"
    )


def find_just_in_time_liquidity(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Find liquidity that was added and removed within one block, with swaps in between.

    Both changes are interleaved with the block's swaps. The number of swaps between them is the
    difference between their running swap counts.
    """
    pool_block_keys = ["pool_address", "block_number"]
    pair_keys = [
        "tx_hash",
        "log_index",
        "removal_log_index",
        "pool_address",
        "provider",
        "block_number",
    ]
    changes, position_ordering = Ordering.by_range(
        checkpoint(changes), [*POSITION_KEY, "block_number"], ["log_index", "tx_hash"]
    )
    pairs, pair_count = checkpoint_and_count(
        position_ordering.following(
            changes, removal_log_index="log_index", removed=negate("delta")
        )
        .where("delta > 0 AND delta = removed")
        .selectExpr(*pair_keys, "delta AS liquidity")
    )
    # Bounds are exclusive: ``side`` sorts a swap with the same log index as a change outside the interval.
    endpoints = pairs.selectExpr(
        "*", "stack(2, log_index, 1, removal_log_index, -1) AS (at, side)"
    )
    block_swaps = swaps.join(
        broadcast_if_small(pairs.select(pool_block_keys), pair_count),
        pool_block_keys,
        "left_semi",
    )
    swap_counts = block_swaps.groupBy(
        *pool_block_keys, F.expr("log_index AS at"), F.expr("0 AS side")
    ).count()
    events, block_ordering = Ordering.by_range(
        checkpoint(endpoints.unionByName(swap_counts, allowMissingColumns=True)),
        pool_block_keys,
        ["at", "side", "tx_hash"],
    )
    running_counts = block_ordering.running_sum(events, seen="coalesce(count, 0)")
    return (
        running_counts.where("side <> 0")
        .groupBy(*pair_keys, "liquidity")
        .agg(F.expr("sum(-side * seen) AS swaps_between"))
        .where("swaps_between > 0")
    )
