"""Transaction anomaly detection using robust z-scores per sender kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import size
from swapmill.operators.enrich import with_labels
from swapmill.operators.swaps import IS_TWO_SIDED, with_block_date, with_usd_value
from swapmill.schemas import AGGREGATOR, CONTRACT, OTHER
from swapmill.scratch import checkpoint, prepare_lookup_table

# Transactions scoring at or above this threshold are flagged for review.
REVIEW_THRESHOLD = 5.0

# Feature name -> (log-scale SQL expression, minimum spread). Without the minimum, any second leg
# would be an extreme outlier in a group dominated by single-leg transactions.
_FEATURES = {
    "size": ("ln(largest_usd)", 0.5),
    "rate": ("IF(rate_high > -rate_low, rate_high, rate_low)", 0.02),
    "route": ("ln(legs)", 0.4),
    "gas": ("ln(gas_used / legs)", 0.1),
    "gas_price": ("ln(gas_price)", 0.1),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_QUANTILE_ACCURACY = 1000


def score_transactions(
    swaps: DataFrame,
    gas: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return each transaction's anomaly ``score``, ``main_reason`` and ``needs_review`` flag.

    Aggregators, other contracts and all remaining senders have separate baselines: each feature's
    median and IQR-based spread, which are robust to outliers. A ``<feature>_z`` column holds the
    robust z-score, or null if the feature is missing. A one-sided leg (nothing paid or nothing
    received) always triggers a review. The score is the Euclidean norm of all the z-scores.
    """
    transactions = checkpoint(_build_features(swaps, gas, tokens, prices, labels))
    quartiles = [
        F.percentile_approx(feature, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
            f"{feature}_at"
        )
        for feature in _FEATURES
    ]
    baselines = prepare_lookup_table(
        transactions.groupBy("sender_kind").agg(*quartiles)
    )
    z_scores = {
        feature: f"({feature} - {feature}_at[1])"
        f" / greatest(({feature}_at[2] - {feature}_at[0]) / {_NORMAL_IQR}, {min_spread})"
        for feature, (_, min_spread) in _FEATURES.items()
    }
    z_scores["one_sided"] = f"IF(one_sided, {REVIEW_THRESHOLD}D, 0D)"
    standardized = transactions.join(baselines, "sender_kind").selectExpr(
        "tx_hash",
        "block_time",
        "sender_kind",
        "legs AS swaps",
        *[f"{z_score} AS {name}_z" for name, z_score in z_scores.items()],
    )
    score = f"sqrt({' + '.join(f'coalesce(pow({name}_z, 2), 0)' for name in z_scores)})"
    reasons = ", ".join(
        f"struct(abs({name}_z) AS z, '{name}' AS name)" for name in z_scores
    )
    return standardized.selectExpr(
        "*",
        f"{score} AS score",
        f"greatest({reasons}).name AS main_reason",
        f"{score} >= {REVIEW_THRESHOLD} AS needs_review",
    )


def _build_features(
    swaps: DataFrame,
    gas: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build one feature row per transaction. Rates are relative to the pool's daily median."""
    legs = with_labels(swaps, labels, "sender")
    for side in (0, 1):
        legs = with_usd_value(
            legs, tokens, prices, f"token{side}", f"amount{side}", f"usd{side}"
        )
    pool_day_key = ["pool_address", "block_date"]
    log_rate = F.when(
        F.expr(IS_TWO_SIDED), F.log(size("amount1")) - F.log(size("amount0"))
    )
    median_rates = (
        with_block_date(swaps)
        .groupBy(pool_day_key)
        .agg(F.percentile_approx(log_rate, 0.5, _QUANTILE_ACCURACY).alias("usual"))
    )
    transactions = (
        legs.join(prepare_lookup_table(median_rates), pool_day_key)
        .withColumn("off", log_rate - F.col("usual"))
        .groupBy("tx_hash")
        .agg(
            F.expr("min(block_time) AS block_time"),
            F.expr("count(*) AS legs"),
            F.expr("max(greatest(usd0, usd1)) AS largest_usd"),
            F.expr("min(off) AS rate_low"),
            F.expr("max(off) AS rate_high"),
            F.expr(f"bool_or(NOT ({IS_TWO_SIDED})) AS one_sided"),
            F.expr(f"bool_or(flow_source = '{AGGREGATOR}') AS by_aggregator"),
            F.expr("bool_or(is_contract) AS by_contract"),
        )
    )
    sender_kind = (
        f"IF(by_aggregator, '{AGGREGATOR}', IF(by_contract, '{CONTRACT}', '{OTHER}'))"
    )
    return transactions.join(gas, "tx_hash", "left").selectExpr(
        "tx_hash",
        "block_time",
        "legs",
        "one_sided",
        f"{sender_kind} AS sender_kind",
        *[f"{expr} AS {feature}" for feature, (expr, _) in _FEATURES.items()],
    )
