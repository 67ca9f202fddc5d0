"""Pool metadata, swap activity and trader concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import exact_abs
from swapmill.operators.ranking import top_per_group
from swapmill.operators.swaps import NEWEST_FIRST, with_block_date, with_usd_volume
from swapmill.scratch import broadcast_if_small, checkpoint_and_count


def with_token_details(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace ``token0`` and ``token1`` with structs of address, symbol and name."""
    for token_col in ("token0", "token1"):
        token_details = tokens.selectExpr(f"address AS {token_col}", "symbol", "name")
        token_struct = F.expr(f"struct({token_col} AS address, symbol, name)")
        pools = (
            pools.join(token_details, token_col, "left")
            .withColumn(token_col, token_struct)
            .drop("symbol", "name")
        )
    return pools


def flatten_tokens(pools: DataFrame) -> DataFrame:
    """Flatten the two token structs into top-level columns such as ``token0_symbol``."""
    field_exprs = [
        f"{token_col}.{field} AS {token_col}_{field}"
        for token_col in ("token0", "token1")
        for field in pools.schema[token_col].dataType.names
    ]
    return pools.selectExpr(
        "pool_address", *field_exprs, "* EXCEPT (pool_address, token0, token1)"
    )


def build_pool_metadata(
    pools: DataFrame, tokens: DataFrame, swaps: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each listed pool with its token structs, fee, and all-time swap count and USD volume."""
    totals = (
        with_usd_volume(swaps, tokens, prices)
        .groupBy("pool_address")
        .agg(F.expr("count(*) AS swaps"), F.expr("sum(volume_usd) AS volume_usd"))
    )
    return (
        with_token_details(pools, tokens)
        .join(totals, "pool_address", "left")
        .selectExpr(
            "pool_address",
            "token0",
            "token1",
            "fee_bps",
            "coalesce(swaps, 0) AS total_swap_count",
            "coalesce(volume_usd, 0) AS total_volume_usd",
        )
    )


def get_recent_swaps(swaps: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` swaps per pool, with their recency rank in ``place``."""
    return top_per_group(swaps, ["pool_address"], NEWEST_FIRST, limit).selectExpr(
        "pool_address",
        "place",
        "block_time",
        "tx_hash",
        "log_index",
        "token0",
        "token1",
        "amount0",
        "amount1",
        "sender",
        "origin",
    )


def summarize_pool_days(swaps: DataFrame) -> DataFrame:
    """Aggregate swap and sender counts, time range and net amounts by day and pool."""
    return (
        with_block_date(swaps)
        .groupBy("block_date", "pool_address")
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("count(DISTINCT sender) AS senders"),
            F.expr("min(block_time) AS first_time"),
            F.expr("max(block_time) AS last_time"),
            F.expr("sum(amount0) AS net_amount0"),
            F.expr("sum(amount1) AS net_amount1"),
        )
    )


def compute_trader_concentration(swaps: DataFrame) -> DataFrame:
    """Compute the top senders' shares of each pool's token0 volume.

    ``concentration`` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a single sender,
    near 0 for many small senders.
    """
    volumes = swaps.groupBy("pool_address", "sender").agg(
        F.sum(exact_abs("amount0")).alias("volume")
    )
    totals = volumes.groupBy("pool_address").agg(
        F.expr("count(*) AS traders"),
        F.expr("sum(double(volume)) AS total"),
        F.expr("sum(pow(volume, 2)) AS squares"),
    )
    top_traders = (
        top_per_group(volumes, ["pool_address"], ["-volume", "sender"], 5)
        .groupBy("pool_address")
        .agg(
            F.expr("min_by(sender, place) AS top_trader"),
            F.expr("max(double(volume)) AS top_volume"),
            F.expr("sum(double(volume)) AS top5_volume"),
        )
    )
    return (
        totals.where("total > 0")
        .join(top_traders, "pool_address")
        .selectExpr(
            "pool_address",
            "traders",
            "top_trader",
            "top_volume / total AS top_share",
            "top5_volume / total AS top5_share",
            "squares / (total * total) AS concentration",
        )
    )


def summarize_launch_activity(
    launches: DataFrame, pools: DataFrame, swaps: DataFrame
) -> DataFrame:
    """Return each launched pool with its listing status, first swap time and swap count in its first 24 hours."""
    launches, launch_count = checkpoint_and_count(launches)
    launch_times = broadcast_if_small(
        launches.select("pool_address", "launched_at"), launch_count
    )
    swap_activity = (
        swaps.join(launch_times, "pool_address")
        .where("block_time >= launched_at")
        .groupBy("pool_address")
        .agg(
            F.expr("min(block_time) AS first_swap_at"),
            F.expr(
                "count_if(block_time < launched_at + INTERVAL 24 HOURS) AS first_day_swaps"
            ),
        )
    )
    return (
        launches.join(
            pools.selectExpr("pool_address", "true AS listed"), "pool_address", "left"
        )
        .join(swap_activity, "pool_address", "left")
        .selectExpr(
            "pool_address",
            "token0",
            "token1",
            "fee_bps",
            "hooked",
            "listed IS NOT NULL AS listed",
            "launched_at",
            "first_swap_at",
            "coalesce(first_day_swaps, 0) AS first_day_swaps",
        )
    )
