"""Transaction-level analytics: hops, routes and gas usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.amounts import negate
from swapmill.operators.enrich import with_hop_index
from swapmill.operators.ranking import top_rows
from swapmill.operators.swaps import (
    transaction_ordering,
    filter_two_sided,
    with_block_date,
)
from swapmill.scratch import prepare_lookup_table

# Gas prices are quoted in wei, the base unit of the native coin.
WEI_PER_COIN = 1e18


def find_multi_hop_transactions(facts: DataFrame) -> DataFrame:
    """Return the swap count, pool count and block time of each transaction with multiple swaps."""
    return (
        transaction_ordering(facts)
        .colocate(facts)
        .groupBy("tx_hash")
        .agg(
            F.expr("count(*) AS swap_count"),
            F.expr("count(DISTINCT pool_address) AS pool_count"),
            F.expr("min(block_time) AS block_time"),
        )
        .where("swap_count > 1")
    )


def get_largest_transactions(facts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` multi-hop transactions by swap count, with their rank in ``place``."""
    swap_counts = facts.groupBy("tx_hash").agg(F.expr("count(*) AS swap_count"))
    return top_rows(
        swap_counts.where("swap_count > 1"), ["-swap_count", "tx_hash"], limit
    )


def get_largest_transaction_hops(facts: DataFrame, limit: int) -> DataFrame:
    """Return every hop of the top ``limit`` multi-hop transactions by swap count."""
    hops = facts.join(
        prepare_lookup_table(get_largest_transactions(facts, limit)), "tx_hash"
    )
    return with_hop_index(hops).selectExpr(
        "place", "tx_hash", "swap_count", "log_index", "hop_index", "pool_address"
    )


def summarize_gas(facts: DataFrame) -> DataFrame:
    """Compute summary statistics of transaction-level gas usage per flow source and hop index."""
    return facts.groupBy("flow_source", "hop_index").agg(
        F.expr("count(*) AS swaps"),
        F.expr("count(gas_used) AS swaps_with_gas"),
        F.expr("min(gas_used) AS min_gas"),
        F.expr("max(gas_used) AS max_gas"),
        F.expr("avg(gas_used) AS mean_gas"),
    )


def compute_gas_spend(swaps: DataFrame, gas: DataFrame) -> DataFrame:
    """Sum gas and fees per day and pool, splitting each transaction's cost evenly across its swaps."""
    leg_counts = (
        with_block_date(transaction_ordering(swaps).colocate(swaps))
        .groupBy("tx_hash", "block_date", "pool_address")
        .agg(F.expr("count(*) AS legs"))
    )
    share = F.col("legs") / F.sum("legs").over(Window.partitionBy("tx_hash"))
    return (
        leg_counts.withColumn("share", share)
        .join(gas, "tx_hash", "left")
        .groupBy("block_date", "pool_address")
        .agg(
            F.expr("sum(legs) AS swaps"),
            F.expr("sum(IF(gas_used IS NULL, 0, legs)) AS swaps_with_gas"),
            F.expr("sum(share * gas_used) AS gas_share"),
            F.expr(f"sum(share * gas_used * gas_price) / {WEI_PER_COIN} AS fee_share"),
        )
        .fillna(0.0, ["gas_share", "fee_share"])
    )


def build_trade_routes(swaps: DataFrame) -> DataFrame:
    """Group each transaction's legs into routes where a leg's input token is the previous leg's output."""
    legs = filter_two_sided(swaps).select(
        "tx_hash",
        "log_index",
        F.expr("IF(amount0 > 0, token0, token1) AS paid"),
        F.expr("IF(amount0 > 0, token1, token0) AS taken"),
        F.expr("greatest(amount0, amount1) AS amount_in"),
        negate("least(amount0, amount1)").alias("amount_out"),
    )
    ordering = transaction_ordering(legs)
    with_prev_token = ordering.previous(legs, taken_before="taken")
    with_route_no = ordering.running_sum(
        with_prev_token, route_no="int(paid IS DISTINCT FROM taken_before)"
    )
    leg_sql = "struct(log_index, paid, hex(taken) AS taken, amount_in, amount_out)"
    routes = with_route_no.groupBy("tx_hash", "route_no").agg(
        F.expr(f"sort_array(collect_list({leg_sql})) AS legs")
    )
    return routes.selectExpr(
        "tx_hash",
        "int(route_no) AS route_no",
        "size(legs) AS hops",
        "lower(concat_ws('>', hex(legs[0].paid), legs.taken)) AS token_path",
        "legs[0].amount_in AS amount_in",
        "element_at(legs, -1).amount_out AS amount_out",
    )
