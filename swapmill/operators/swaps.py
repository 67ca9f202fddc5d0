"""Swap filters and derived columns shared by most analyses."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import size, to_token_units
from swapmill.functions.ids import parse_id
from swapmill.functions.times import utc_midnight, utc_date
from swapmill.operators.ordered import Ordering

# Chronological sort order for swaps.
SWAP_ORDER = ("block_time", "log_index", "tx_hash")

# Sort order for listings and exports: newest first, with ties broken by the swap's key.
NEWEST_FIRST = ("-block_time", "tx_hash", "log_index")

# Matches swaps in which one token is paid in and the other is paid out.
IS_TWO_SIDED = "(amount0 > 0 AND amount1 < 0) OR (amount0 < 0 AND amount1 > 0)"

# Maximum number of target pools to inline in an IN predicate; larger sets use a semi join.
MAX_LISTED_POOLS = 1000


def filter_target_pools(df: DataFrame, pools: DataFrame) -> DataFrame:
    """Filter to rows from pools marked ``is_target``.

    A short ID list is pushed down to the Parquet reader, which then skips other pools' row groups.
    """
    targets = pools.where("is_target").select("pool_address")
    target_rows = targets.take(MAX_LISTED_POOLS + 1)
    if not target_rows or len(target_rows) > MAX_LISTED_POOLS:
        return df.join(targets, "pool_address", "left_semi")
    literals = ", ".join(f"X'{pool.hex()}'" for (pool,) in target_rows)
    return df.where(f"pool_address IN ({literals})")


def filter_by_pool(df: DataFrame, pool: str) -> DataFrame:
    """Filter to rows from one pool, given its address as a hex string."""
    return df.where(F.col("pool_address") == F.lit(parse_id(pool)))


def get_transaction_legs(df: DataFrame, tx_hash: str) -> DataFrame:
    """The legs of one transaction, given as hex, in the order in which they ran."""
    return df.where(F.col("tx_hash") == F.lit(parse_id(tx_hash))).orderBy("log_index")


def transaction_ordering(swaps: DataFrame) -> Ordering:
    """Return an ordering of ``swaps`` by log index within each transaction."""
    return Ordering.by_position(swaps, ["tx_hash"], ["log_index"])


def since(df: DataFrame, day: date) -> DataFrame:
    """Filter to rows whose ``block_time`` is at or after UTC midnight on ``day``."""
    return df.where(F.col("block_time") >= utc_midnight(day))


def filter_stored_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of an append-only table as of ``cutoff``, excluding null ``created_at`` rows."""
    return df.where(F.col("created_at") < cutoff)


def filter_two_sided(swaps: DataFrame) -> DataFrame:
    """Filter to swaps whose two amounts are non-zero and have opposite signs."""
    return swaps.where(IS_TWO_SIDED)


def with_rate(swaps: DataFrame) -> DataFrame:
    """Filter to two-sided swaps and add ``rate``: base units of token1 per base unit of token0."""
    return filter_two_sided(swaps).withColumn(
        "rate", F.try_divide(size("amount1"), size("amount0"))
    )


def with_block_date(df: DataFrame) -> DataFrame:
    """Add ``block_date``, the UTC date of ``block_time``, unless the column already exists."""
    if "block_date" in df.columns:
        return df
    return df.withColumn("block_date", utc_date("block_time"))


def with_decimals(
    df: DataFrame, tokens: DataFrame, token_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the decimals of the token in ``token_col``; null if unknown."""
    return df.join(
        tokens.selectExpr(f"address AS {token_col}", f"decimals AS {name}"),
        token_col,
        "left",
    )


def with_daily_price(
    df: DataFrame, prices: DataFrame, token_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the price of the token in ``token_col`` on ``block_date``; null if unknown."""
    quotes = prices.selectExpr(
        "price_date AS block_date",
        f"token_address AS {token_col}",
        f"price_usd AS {name}",
    )
    return with_block_date(df).join(quotes, ["block_date", token_col], "left")


def with_usd_value(
    df: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    token_col: str,
    amount_col: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the absolute USD value of ``amount_col`` at that day's price, or null."""
    df = with_daily_price(
        with_decimals(df, tokens, token_col, "_decimals"), prices, token_col, "_price"
    )
    usd_value = to_token_units(amount_col, "_decimals") * F.col("_price")
    return df.withColumn(name, usd_value).drop("_decimals", "_price")


def with_usd_volume(
    swaps: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add ``block_date`` and ``volume_usd``, the USD value of the token0 side; 0 if unknown."""
    with_volume = with_usd_value(
        swaps, tokens, prices, "token0", "amount0", "volume_usd"
    )
    return with_volume.fillna(0.0, "volume_usd")


def pool_kind(hooked: str = "hooks IS NOT NULL") -> Column:
    """Return a ``pool_kind`` column indicating whether a pool has a hook contract attached."""
    return F.expr(f"IF({hooked}, 'Hooked', 'Static') AS pool_kind")
