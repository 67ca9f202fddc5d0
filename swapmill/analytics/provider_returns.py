"""Fee income of liquidity positions and their gain or loss relative to holding the tokens.

The feed is incomplete, so results computed from it alone are estimates based on these assumptions:

* A swap's entire fee is allocated to the positions in range at its final tick, pro rata by their
  liquidity at that time. Liquidity added before the feed starts is unknown and receives no fees.
* Withdrawals in excess of observed deposits are ignored.
* A pool whose hook sets the fee is assumed to charge the mean fixed fee of its token pair.
* Amounts are valued at the pool's latest tick and the latest known USD price of one of its tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.analytics.fee_attribution import (
    IS_CHANGE,
    compute_earned_fees,
    build_pool_history,
)
from swapmill.analytics.positions import (
    compute_accrued_fees,
    filter_funded_changes,
    get_latest_events,
    sqrt_price_sql,
    clamped_sqrt_price_sql,
    filter_valid_changes,
    with_seen_liquidity,
)
from swapmill.functions.amounts import size
from swapmill.operators.ordered import Ordering
from swapmill.operators.swaps import (
    SWAP_ORDER,
    pool_kind,
    filter_two_sided,
    with_decimals,
)
from swapmill.scratch import checkpoint, prepare_lookup_table
from swapmill.sources.feed import (
    POSITION_KEY,
    get_known_pools,
    liquidity_changes,
    valid_swaps,
)

# Fallback fee for token pairs that have no fixed-fee pool.
DEFAULT_FEE_BPS = 30

# Sanity limit on deposits: no real position has exceeded this USD value.
MAX_PLAUSIBLE_DEPOSIT_USD = 1e10

# Data quality status of a position. Fees that exceed the deposit are caused by a swap with an
# implausible amount, or by fees that belong to liquidity missing from the feed.
_STATUS_SQL = f"""CASE
    WHEN liquidity IS NULL THEN 'unfunded'
    WHEN pool_kind IS NULL THEN 'unknown_pair'
    WHEN deposited_usd IS NULL THEN 'unpriced'
    WHEN deposited_usd > {MAX_PLAUSIBLE_DEPOSIT_USD} THEN 'implausible_size'
    WHEN fees_usd > deposited_usd THEN 'implausible_fees'
    ELSE 'estimated'
END"""


def compute_provider_returns(
    events: DataFrame, pools: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate returns, one row per position. Usable rows have a ``status`` of 'estimated'.

    ``versus_holding_usd`` is the value of the tokens withdrawn and still held, minus the value of
    those deposited. Adding ``fees_usd`` gives ``net_gain_usd``. The USD columns are null if the
    position was never funded, its pool's pair is unknown or neither token has a price.
    """
    pricing = prepare_lookup_table(
        _get_pool_pricing(get_known_pools(pools, events), tokens, prices)
    )
    all_changes = checkpoint(liquidity_changes(events))
    capped_changes = checkpoint(cap_withdrawals(all_changes))
    history = build_pool_history(
        capped_changes, _compute_swap_fees(valid_swaps(events), pricing)
    )
    last_tick = F.max_by("pool_tick", F.struct(*SWAP_ORDER)).alias("last_tick")
    last_ticks = prepare_lookup_table(history.groupBy("pool_address").agg(last_tick))
    flows = _compute_token_flows(
        history.where(IS_CHANGE).join(last_ticks, "pool_address")
    )
    return _value_positions(
        all_changes,
        flows.join(compute_earned_fees(history), list(POSITION_KEY)),
        pricing,
    )


def compute_position_returns(
    changes: DataFrame,
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compute position returns from typed liquidity changes and the pool state reported by swaps.

    Like ``compute_provider_returns``, but the inputs include the fee charged and the total active
    liquidity, so neither is assumed. A position whose withdrawals ever exceeded its observed
    deposits is marked 'unfunded'.
    """
    pricing = prepare_lookup_table(
        _get_pool_pricing(pools.select("*", pool_kind()), tokens, prices)
    )
    changes = filter_valid_changes(changes)
    funded_changes = checkpoint(filter_funded_changes(changes))
    last_ticks = get_latest_events(changes, swaps, "pool_address").select(
        "pool_address", "last.tick"
    )
    flows = _compute_token_flows(
        funded_changes.selectExpr(
            *POSITION_KEY, "liquidity_delta AS delta", "tick AS pool_tick"
        ).join(
            prepare_lookup_table(last_ticks.withColumnRenamed("tick", "last_tick")),
            "pool_address",
        )
    )
    fees = compute_accrued_fees(
        funded_changes, with_seen_liquidity(swaps, funded_changes)
    )
    return _value_positions(
        changes, flows.join(fees, list(POSITION_KEY)), pricing
    ).drop("fee_assumed")


def _value_positions(
    changes: DataFrame, amounts: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Convert token ``amounts`` to USD and assign a status for every position in ``changes``."""
    keys = changes.select(*POSITION_KEY).distinct()
    positions = keys.join(amounts, list(POSITION_KEY), "left").join(
        pricing, "pool_address", "left"
    )
    valued = positions.withColumn(
        "usd", F.expr("coalesce(unit0_usd, unit1_usd * rate)")
    ).selectExpr(
        *POSITION_KEY,
        "pool_kind",
        "fee_assumed",
        "liquidity",
        "fees0",
        "fees1",
        "(deposited0 + deposited1 / rate) * usd AS deposited_usd",
        "(fees0 + fees1 / rate) * usd AS fees_usd",
        "(gained0 + gained1 / rate) * usd AS versus_holding_usd",
    )
    net_gain = F.expr("fees_usd + versus_holding_usd")
    return valued.withColumns(
        {
            "liquidity": F.expr("coalesce(liquidity, 0)"),
            "net_gain_usd": net_gain,
            "net_return": F.try_divide(net_gain, "deposited_usd"),
            "status": F.expr(_STATUS_SQL),
        }
    )


def cap_withdrawals(changes: DataFrame) -> DataFrame:
    """Cap each withdrawal at the position's liquidity balance at that time.

    The balance floored at 0 equals the running sum minus its running minimum.
    """
    changes, ordering = Ordering.by_range(changes, POSITION_KEY, SWAP_ORDER)
    balances = checkpoint(ordering.running_sum(changes, balance="delta"))
    with_min_balance = ordering.running_min(
        balances, low_before="least(balance - delta, 0)"
    )
    prev_balance_sql = "balance - delta - low_before"
    capped = with_min_balance.withColumn(
        "delta", F.expr(f"greatest(delta, 0 - ({prev_balance_sql}))")
    )
    return capped.where("delta <> 0").select(*POSITION_KEY, *SWAP_ORDER, "delta")


def _get_pool_pricing(
    pools: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each pool's kind, fee rate and latest USD price per base unit of each token."""
    latest_prices = (
        prices.where("price_usd > 0")
        .groupBy("token_address")
        .agg(F.expr("max_by(price_usd, price_date) AS price_usd"))
    )
    unit_prices = with_decimals(
        latest_prices, tokens, "token_address", "decimals"
    ).selectExpr("token_address", "price_usd * pow(10, -decimals)")
    for side in (0, 1):
        token_col = f"token{side}"
        pools = pools.join(
            unit_prices.toDF(token_col, f"unit{side}_usd"), token_col, "left"
        )
    avg_pair_fee = F.avg("fee_bps").over(Window.partitionBy("token0", "token1"))
    return pools.select(
        "pool_address",
        "unit0_usd",
        "unit1_usd",
        "pool_kind",
        F.expr("fee_bps IS NULL AS fee_assumed"),
        (F.coalesce("fee_bps", avg_pair_fee, F.lit(DEFAULT_FEE_BPS)) / 10_000).alias(
            "fee_rate"
        ),
    )


def _compute_swap_fees(swaps: DataFrame, pricing: DataFrame) -> DataFrame:
    """Return each swap's tick and fee. The fee is charged on the input token."""
    fee_cols = [
        (size(f"greatest(amount{side}, 0)") * F.col("fee_rate")).alias(f"fee{side}")
        for side in (0, 1)
    ]
    priced_swaps = (
        filter_two_sided(swaps).where("tick IS NOT NULL").join(pricing, "pool_address")
    )
    return priced_swaps.select("pool_address", *SWAP_ORDER, "tick", *fee_cols)


def _compute_token_flows(changes: DataFrame) -> DataFrame:
    """Compute each position's token deposits and token gains from subsequent price movement.

    If no swap provides a pool tick, the midpoint of the position's tick range is used.
    """
    mid_tick = "(double(tick_lower) + tick_upper) / 2"
    change_tick = f"coalesce(pool_tick, {mid_tick})"
    end_tick = f"coalesce(last_tick, {mid_tick})"
    sqrt_prices = changes.selectExpr(
        *POSITION_KEY,
        "delta",
        f"{sqrt_price_sql('tick_lower')} AS low",
        f"{sqrt_price_sql('tick_upper')} AS high",
        f"{clamped_sqrt_price_sql(change_tick)} AS at_change",
        f"{clamped_sqrt_price_sql(end_tick)} AS at_end",
        f"pow({sqrt_price_sql(end_tick)}, 2) AS rate",
    )
    return sqrt_prices.groupBy(*POSITION_KEY).agg(
        F.expr("sum(delta) AS liquidity"),
        F.expr("max(rate) AS rate"),
        F.expr("sum(greatest(delta, 0) * (1 / at_change - 1 / high)) AS deposited0"),
        F.expr("sum(greatest(delta, 0) * (at_change - low)) AS deposited1"),
        F.expr("sum(delta * (1 / at_end - 1 / at_change)) AS gained0"),
        F.expr("sum(delta * (at_end - at_change)) AS gained1"),
    )
