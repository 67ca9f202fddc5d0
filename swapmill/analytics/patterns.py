"""Detect suspicious trading patterns: arbitrage, sandwich attacks and wash trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.amounts import exact_abs, negate
from swapmill.functions.times import HOUR_SECONDS, seconds_between
from swapmill.operators.ordered import Ordering
from swapmill.operators.swaps import (
    SWAP_ORDER,
    transaction_ordering,
    filter_two_sided,
    with_block_date,
    with_usd_value,
)
from swapmill.scratch import checkpoint, checkpoint_and_aggregate


def find_cyclic_arbitrage(
    swaps: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return per-token gains of multi-swap transactions with a net gain in some token and no net loss in any."""
    token_flows = with_block_date(
        transaction_ordering(swaps).colocate(swaps)
    ).selectExpr(
        "tx_hash",
        "block_date",
        "stack(2, token0, amount0, 1, token1, amount1, 0) AS (token_address, paid, swap)",
    )
    gains = token_flows.groupBy("tx_hash", "token_address").agg(
        F.expr("min(block_date) AS block_date"),
        F.expr("sum(swap) AS swaps"),
        negate("sum(paid)").alias("gain"),
    )
    tx_window = Window.partitionBy("tx_hash")
    profits = gains.withColumns(
        {
            "block_date": F.min("block_date").over(tx_window),
            "swaps": F.sum("swaps").over(tx_window),
            "worst": F.min("gain").over(tx_window),
        }
    ).where("swaps > 1 AND worst >= 0 AND gain > 0")
    profits_usd = with_usd_value(
        profits, tokens, prices, "token_address", "gain", "gain_usd"
    )
    return profits_usd.selectExpr(
        "tx_hash", "token_address", "block_date", "swaps", "gain", "gain_usd"
    )


def sandwiched_swaps(swaps: DataFrame) -> DataFrame:
    """Find swaps that another signer front-ran and then back-ran within the same block.

    Swaps are numbered per block, pool and direction. Each front-run/back-run pair is exploded to its
    victims' sequence numbers and equi-joined on them, which avoids comparing swaps pairwise.
    """
    pool_block_keys = ["block_number", "pool_address"]
    order_cols = ["log_index", "tx_hash"]
    trades = filter_two_sided(swaps).selectExpr(
        *pool_block_keys, *order_cols, "origin", "amount0 < 0 AS buys"
    )
    trades = checkpoint(_filter_sandwich_candidates(trades, _find_skewed_blocks(swaps)))
    trades, block_ordering = Ordering.by_range(trades, pool_block_keys, order_cols)
    running_counts = block_ordering.running_sum(
        trades, buys_seen="int(buys)", sales_seen="int(NOT buys)"
    )
    numbered_trades = running_counts.withColumns(
        {
            "number": F.expr("IF(buys, buys_seen, sales_seen)"),
            "opposite_seen": F.expr("IF(buys, sales_seen, buys_seen)"),
        }
    )
    signer_ordering = Ordering(
        [*pool_block_keys, "origin"], order_cols, block_ordering.slice_by
    )
    attack_pairs = signer_ordering.following(
        numbered_trades.where("origin IS NOT NULL"),
        back="struct(tx_hash, log_index, buys, opposite_seen)",
    ).where(
        "back.buys <> buys AND back.tx_hash <> tx_hash AND back.opposite_seen > number"
    )
    victim_keys = attack_pairs.selectExpr(
        *pool_block_keys,
        "buys",
        "explode(sequence(number + 1, back.opposite_seen)) AS number",
        "tx_hash AS front_tx_hash",
        "log_index AS front_log_index",
        "back.tx_hash AS back_tx_hash",
        "back.log_index AS back_log_index",
        "origin AS attacker",
    )
    return (
        victim_keys.join(
            numbered_trades.where("number > 1"), [*pool_block_keys, "buys", "number"]
        )
        .where("front_log_index < log_index AND log_index < back_log_index")
        .selectExpr(
            "tx_hash",
            "log_index",
            "front_tx_hash",
            "front_log_index",
            "back_tx_hash",
            "back_log_index",
            "attacker",
            "pool_address",
            "block_number",
        )
    )


def find_round_trip_swaps(
    swaps: DataFrame, max_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Find swaps reversed by the signer's next swap in the pool, within ``max_seconds`` and 1% of ``amount0``."""
    signer_pool_keys = ["origin", "pool_address"]
    trades = filter_two_sided(swaps.where("origin IS NOT NULL")).select(
        *signer_pool_keys, *SWAP_ORDER, "amount0", "amount1"
    )
    trades, signer_ordering = Ordering.by_range(trades, signer_pool_keys, SWAP_ORDER)
    trade_pairs = signer_ordering.following(
        trades, next="struct(block_time, tx_hash, log_index, amount0, amount1)"
    )
    held_seconds = seconds_between("block_time", "next.block_time")
    # A residual that overflows is far above 1%, so the resulting null correctly filters out the row.
    scaled_residual = F.try_multiply(
        exact_abs("try_add(amount0, next.amount0)"), F.lit(100)
    )
    return trade_pairs.where(
        F.expr("tx_hash <> next.tx_hash")
        & (held_seconds <= max_seconds)
        & (scaled_residual <= exact_abs("amount0"))
    ).select(
        "tx_hash",
        "log_index",
        F.expr("next.tx_hash AS next_tx_hash"),
        F.expr("next.log_index AS next_log_index"),
        "origin",
        "pool_address",
        held_seconds.alias("held_seconds"),
        F.expr("amount1 + next.amount1 AS net_amount1"),
    )


def _find_skewed_blocks(swaps: DataFrame) -> list[int]:
    """Return blocks with more swaps than the average shuffle partition.

    There are fewer such blocks than partitions, so they are safe to collect.
    """
    num_partitions = int(swaps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_counts = (
        swaps.where("block_number IS NOT NULL").groupBy("block_number").count()
    )
    block_counts, total_swaps = checkpoint_and_aggregate(
        block_counts, F.expr("coalesce(sum(count), 0)")
    )
    return [
        block
        for block, _ in block_counts.where(
            F.col("count") > total_swaps / num_partitions
        ).collect()
    ]


def _filter_sandwich_candidates(
    trades: DataFrame, skewed_blocks: list[int]
) -> DataFrame:
    """Per block and pool, keep swaps from the first to the last made by any signer who trades in both directions.

    No other swap can be a front-run, back-run or victim. Each block is filtered by a single task, so
    ``skewed_blocks`` are passed through unfiltered.
    """
    pool_block_keys = ["block_number", "pool_address"]
    block_window = Window.partitionBy(*pool_block_keys)
    signer_window = Window.partitionBy(*pool_block_keys, "origin")
    is_skewed = F.col("block_number").isin(skewed_blocks)
    is_bidirectional = F.col("origin").isNotNull() & (
        F.min("buys").over(signer_window) != F.max("buys").over(signer_window)
    )
    in_bounds = F.col("log_index").between(
        F.min("bound").over(block_window), F.max("bound").over(block_window)
    )
    candidates = (
        trades.dropna(subset=pool_block_keys)
        .where(~is_skewed)
        .repartition("block_number")
        .withColumn("bound", F.when(is_bidirectional, F.col("log_index")))
        .withColumn("inside", in_bounds)
        .where("inside")
    )
    return candidates.select(*trades.columns).union(trades.where(is_skewed))
