"""Filter the decoded chain feed, and parse and validate its JSON event parameters.

Logs may be delivered more than once, always as exact duplicates. They are deduplicated with
``distinct`` after parsing, when rows are narrow and map-side aggregation reduces the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import parse_amount
from swapmill.functions.columns import with_pushdown_barrier
from swapmill.functions.documents import with_json_object
from swapmill.functions.ids import REQUIRED_0X, parse_address
from swapmill.operators.ranking import top_per_group
from swapmill.operators.swaps import pool_kind
from swapmill.schemas import HASH_BYTES

# The pool contract events that are indexed.
SWAP = "Swap"
INITIALIZE = "Initialize"
MODIFY_LIQUIDITY = "ModifyLiquidity"

_PARAM_SCHEMAS = {
    SWAP: "sender string, amount0 string, amount1 string, tick int",
    INITIALIZE: "token0 string, token1 string, feeBps int, hooks string",
    MODIFY_LIQUIDITY: "sender string, tickLower int, tickUpper int, liquidityDelta string",
}

# Sort key that puts logs in on-chain order.
CHAIN_ORDER = ("block_number", "log_index", "tx_hash")

# Columns that uniquely identify a liquidity position.
POSITION_KEY = ("pool_address", "provider", "tick_lower", "tick_upper")


@dataclass(frozen=True)
class FeedScope:
    """The subset of the feed that a deployment indexes, by chain, contract and start block."""

    chain_id: int
    contract: bytes
    start_block: int

    def select(self, events: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to the events in scope."""
        return events.where(
            (F.col("chain_id") == self.chain_id)
            & (F.col("contract") == F.lit(self.contract))
            & (F.col("block_number") >= self.start_block)
        ).drop("chain_id", "contract")


def _parse_events(events: DataFrame, event_name: str) -> DataFrame:
    """Filter to one event type and parse its parameters into ``args`` (null if malformed)."""
    matching_events = events.where(f"event_name = '{event_name}'")
    return with_json_object(
        matching_events, "args", "params", _PARAM_SCHEMAS[event_name]
    )


def validate_swap_events(events: DataFrame) -> DataFrame:
    """Parse swap events and add a rejection ``reason`` (null if valid). Duplicates are kept."""
    parsed = with_pushdown_barrier(
        _parse_events(events, SWAP),
        sender=parse_address("args.sender"),
        amount0=parse_amount("args.amount0"),
        amount1=parse_amount("args.amount1"),
    )
    reason = f"""CASE
        WHEN octet_length(tx_hash) <> {HASH_BYTES} THEN 'tx_hash'
        WHEN pool_address IS NULL THEN 'no_pool'
        WHEN args IS NULL THEN 'params'
        WHEN sender IS NULL THEN 'sender'
        WHEN amount0 IS NULL OR amount1 IS NULL THEN 'amount'
    END"""
    value_exprs = ["sender", "amount0", "amount1", "args.tick", f"{reason} AS reason"]
    return parsed.selectExpr(
        "block_time", *CHAIN_ORDER, "pool_address", "origin", "params", *value_exprs
    )


def with_pool_tokens(validated_swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Add each pool's token pair to validated swaps, marking swaps in unlisted pools invalid."""
    joined = validated_swaps.join(
        pools.select("pool_address", "token0", "token1"), "pool_address", "left"
    )
    reason = F.expr("coalesce(reason, IF(token0 IS NULL, 'unknown_pool', NULL))")
    return joined.withColumn("reason", reason)


def valid_swaps(events: DataFrame) -> DataFrame:
    """Return valid, deduplicated swaps for all pools, including unlisted ones."""
    return (
        validate_swap_events(events)
        .where("reason IS NULL")
        .drop("reason", "params")
        .distinct()
    )


def liquidity_changes(events: DataFrame) -> DataFrame:
    """Return valid, deduplicated liquidity position changes with their signed ``delta``."""
    parsed = with_pushdown_barrier(
        _parse_events(events, MODIFY_LIQUIDITY),
        provider=parse_address("args.sender", REQUIRED_0X),
        tick_lower=F.col("args.tickLower"),
        tick_upper=F.col("args.tickUpper"),
        delta=parse_amount("args.liquidityDelta"),
    )
    changes = parsed.select("block_time", *CHAIN_ORDER, *POSITION_KEY, "delta")
    return changes.dropna().where("tick_lower < tick_upper").distinct()


def extract_initialized_pools(events: DataFrame) -> DataFrame:
    """Return each pool's pair, fee, hook flag and launch time from its first valid Initialize."""
    init_events = _parse_events(events, INITIALIZE).select(
        *CHAIN_ORDER,
        "pool_address",
        parse_address("args.token0", REQUIRED_0X).alias("token0"),
        parse_address("args.token1", REQUIRED_0X).alias("token1"),
        F.expr("args.feeBps AS fee_bps"),
        F.expr("args.hooks IS NOT NULL AS hooked"),
        F.expr("block_time AS launched_at"),
    )
    valid_events = init_events.dropna(subset=["pool_address", "token0", "token1"])
    return top_per_group(valid_events, ["pool_address"], CHAIN_ORDER, 1).drop(
        "place", *CHAIN_ORDER
    )


def get_known_pools(pools: DataFrame, events: DataFrame) -> DataFrame:
    """Return the pair, fee and kind of listed pools and unlisted pools initialized in the feed."""
    pool_columns = ["pool_address", "token0", "token1", "fee_bps"]
    unlisted = extract_initialized_pools(events).join(
        pools, "pool_address", "left_anti"
    )
    return pools.select(*pool_columns, pool_kind()).union(
        unlisted.select(*pool_columns, pool_kind("hooked"))
    )
