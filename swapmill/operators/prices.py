"""Daily USD prices from base prices, a price feed and swap-implied rates, with forward filling."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.amounts import size, to_token_units
from swapmill.functions.times import explode_trailing_days, window_start_date
from swapmill.operators.swaps import (
    filter_two_sided,
    with_block_date,
    with_daily_price,
    with_decimals,
)
from swapmill.schemas import PRICE_TYPE
from swapmill.scratch import prepare_lookup_table

# The stored price table covers the run date and the 29 days before it.
PRICE_HISTORY_DAYS = 30

_MAX_PRICE = "9999999999.99999999"


def generate_price_history(
    tokens: DataFrame, end_date: date, days: int = PRICE_HISTORY_DAYS
) -> DataFrame:
    """Generate placeholder prices within 5% of the base price, for deployments without a feed.

    The jitter is a hash of token and date, so a refresh never changes an earlier day's price.
    """
    jitter_factor = "0.95 + CAST(pmod(xxhash64(address, price_date), 100001) AS decimal(6)) * 0.000001"
    token_dates = tokens.where("base_price_usd IS NOT NULL").withColumn(
        "price_date", explode_trailing_days(end_date, days)
    )
    return token_dates.selectExpr(
        "price_date",
        "address AS token_address",
        f"CAST(least(base_price_usd * ({jitter_factor}), {_MAX_PRICE}) AS {PRICE_TYPE}) AS price_usd",
    )


def filter_recent_prices(
    prices: DataFrame, end_date: date, days: int = PRICE_HISTORY_DAYS
) -> DataFrame:
    """Filter prices to the trailing ``days`` days, up to and including ``end_date``."""
    return prices.where(
        F.col("price_date").between(window_start_date(end_date, days), end_date)
    )


def daily_pair_volumes(swaps: DataFrame) -> DataFrame:
    """Aggregate daily swap volume by token pair.

    Each pair appears in both directions: ``amount`` base units of ``token_address`` were exchanged
    for ``other_amount`` of ``other_token``, and ``swaps`` is the swap count.
    """
    pairs = (
        with_block_date(filter_two_sided(swaps))
        .groupBy("block_date", "token0", "token1")
        .agg(
            F.count("*").alias("swaps"),
            F.sum(size("amount0")).alias("size0"),
            F.sum(size("amount1")).alias("size1"),
        )
    )
    return pairs.selectExpr(
        "block_date",
        "swaps",
        "stack(2, token0, size0, token1, size1, token1, size1, token0, size0)"
        " AS (token_address, amount, other_token, other_amount)",
    )


def implied_prices(swaps: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each token's daily volume-weighted average price from swaps against priced tokens."""
    volumes = with_decimals(
        daily_pair_volumes(swaps), tokens, "token_address", "decimals"
    )
    volumes = with_decimals(volumes, tokens, "other_token", "other_decimals")
    volumes = with_daily_price(volumes, prices, "other_token", "other_price")
    priced = volumes.where(
        "other_price > 0 AND decimals IS NOT NULL AND other_decimals IS NOT NULL"
    )
    volume_usd = F.sum(
        to_token_units("other_amount", "other_decimals") * F.col("other_price")
    )
    return priced.groupBy(F.expr("block_date AS price_date"), "token_address").agg(
        F.sum("swaps").alias("observations"),
        volume_usd.alias("volume_usd"),
        F.try_divide(volume_usd, F.sum(to_token_units("amount", "decimals"))).alias(
            "price_usd"
        ),
    )


def coalesce_price_sources(**sources: DataFrame) -> DataFrame:
    """Select one price per date and token from named daily price tables, given in priority order.

    Only positive prices are considered. ``offers`` is the number of sources that provided one.
    """
    ranked_sources = [
        prices.selectExpr(
            "price_date",
            "token_address",
            "CAST(price_usd AS double) AS price_usd",
            f"{priority} AS preference",
        )
        for priority, prices in enumerate(sources.values(), start=1)
    ]
    return (
        reduce(DataFrame.unionByName, ranked_sources)
        .where("price_usd > 0")
        .groupBy("price_date", "token_address")
        .agg(
            F.min_by("price_usd", "preference").alias("price_usd"),
            F.element_at(F.lit(list(sources)), F.min("preference")).alias(
                "price_source"
            ),
            F.count("*").cast("int").alias("offers"),
        )
    )


def combined_prices(
    swaps: DataFrame,
    tokens: DataFrame,
    feed: DataFrame,
    end_date: date,
    days: int = PRICE_HISTORY_DAYS,
) -> DataFrame:
    """Return daily feed prices, falling back to the swap-implied price and then the base price."""
    base_prices = tokens.selectExpr(
        "address AS token_address", "base_price_usd AS price_usd"
    )
    feed = filter_recent_prices(feed, end_date, days)
    return coalesce_price_sources(
        feed=feed,
        swaps=implied_prices(swaps, tokens, feed),
        base=base_prices.withColumn(
            "price_date", explode_trailing_days(end_date, days)
        ),
    )


def with_last_known_prices(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each token's latest positive price as of the swap date, and that price's age in days.

    Prices are forward-filled on the small table of distinct traded tokens and dates, which avoids
    sorting the swaps or using a range join.
    """
    dated_swaps = with_block_date(swaps)
    token_dates = dated_swaps.selectExpr(
        "block_date", "explode(array(token0, token1)) AS token"
    ).distinct()
    quotes = prices.where("price_usd > 0").selectExpr(
        "price_date AS block_date",
        "token_address AS token",
        "struct(price_date, price_usd) AS quote",
    )
    token_window = Window.partitionBy("token").orderBy("block_date")
    filled = (
        token_dates.unionByName(quotes, allowMissingColumns=True)
        .withColumn("known", F.max("quote").over(token_window))
        .where("quote IS NULL")
        .selectExpr(
            "block_date",
            "token",
            "known.price_usd",
            "datediff(block_date, known.price_date)",
        )
    )
    filled = prepare_lookup_table(filled)
    for side in (0, 1):
        join_key = ["block_date", f"token{side}"]
        dated_swaps = dated_swaps.join(
            filled.toDF(*join_key, f"price{side}_usd", f"price{side}_age_days"),
            join_key,
            "left",
        )
    return dated_swaps
