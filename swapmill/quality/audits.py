"""Audits for missing data, referential integrity and ingestion lag."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from swapmill.operators.gas import transactions_without_gas
from swapmill.operators.labels import contract_candidates
from swapmill.operators.ranking import exact_quantiles, number_rows, top_per_group
from swapmill.operators.swaps import with_block_date, with_daily_price

# The nightly refresh starts at this UTC hour.
REFRESH_HOUR = 2

# The number of lookups per fetcher batch.
LOOKUP_BATCH_SIZE = 100


def pending_lookups(
    swaps: DataFrame,
    gas: DataFrame,
    labels: DataFrame,
    batch_size: int = LOOKUP_BATCH_SIZE,
) -> DataFrame:
    """Return all pending receipt and bytecode lookups, assigned to numbered batches in id order."""
    receipt_lookups = transactions_without_gas(swaps, gas).selectExpr(
        "'gas'", "tx_hash", "swaps"
    )
    code_lookups = contract_candidates(swaps, labels).selectExpr(
        "'code'", "address", "swaps"
    )
    pending = receipt_lookups.union(code_lookups).toDF("kind", "lookup_id", "swaps")
    return number_rows(pending, ["kind"], ["lookup_id"]).selectExpr(
        *pending.columns, f"(place - 1) DIV {batch_size} + 1 AS batch_no"
    )


def find_price_gaps(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each range of consecutive days on which a token traded without a price, with its swap count."""
    traded_tokens = with_block_date(facts).selectExpr(
        "block_date", "stack(2, token0, nullif(token1, token0)) AS token_address"
    )
    daily_counts = traded_tokens.dropna().groupBy("token_address", "block_date").count()
    unpriced = with_daily_price(daily_counts, prices, "token_address", "price").where(
        "coalesce(price, 0) <= 0"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("token_address").orderBy("block_date")
    )
    return (
        unpriced.withColumn("gap", F.date_sub("block_date", row_number))
        .groupBy("token_address", "gap")
        .agg(
            F.expr("min(block_date) AS first_day"),
            F.expr("max(block_date) AS last_day"),
            F.expr("count(*) AS days"),
            F.expr("sum(count) AS swaps"),
        )
        .drop("gap")
    )


def audit_referential_integrity(
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    gas: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts for each integrity rule that no table enforces."""
    audit_results = [
        _audit_swaps(swaps, pools, tokens),
        _audit_transactions(swaps, gas),
        _audit_labels(swaps, labels),
    ]
    return reduce(DataFrame.unionByName, audit_results)


def _count_violations(df: DataFrame, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return one row of counts per rule. ``rules`` maps names to SQL (row weight, failure condition) pairs."""
    rule_structs = ", ".join(
        f"struct('{name}' AS rule_name, coalesce(sum({weight}), 0) AS checked,"
        f" coalesce(sum(IF({failure_condition}, {weight}, 0)), 0) AS failed)"
        for name, (weight, failure_condition) in rules.items()
    )
    return df.selectExpr(f"array({rule_structs}) AS tallies").selectExpr(
        "inline(tallies)"
    )


def _audit_swaps(swaps: DataFrame, pools: DataFrame, tokens: DataFrame) -> DataFrame:
    is_one_sided = F.expr("sign(amount0) * sign(amount1) >= 0 AS one_sided")
    swap_counts = swaps.groupBy(
        "pool_address", "token0", "token1", is_one_sided
    ).count()
    listed_pairs = pools.selectExpr(
        "pool_address", "token0 AS listed0", "token1 AS listed1"
    )
    swap_counts = swap_counts.join(listed_pairs, "pool_address", "left")
    for side in (0, 1):
        known_tokens = tokens.selectExpr(
            f"address AS token{side}", f"true AS known{side}"
        )
        swap_counts = swap_counts.join(known_tokens, f"token{side}", "left")
    return _count_violations(
        swap_counts,
        {
            "unlisted_pool": ("count", "listed0 IS NULL"),
            "pair_mismatch": ("count", "listed0 <> token0 OR listed1 <> token1"),
            "unknown_token": ("count", "known0 IS NULL OR known1 IS NULL"),
            "one_sided": ("count", "one_sided"),
        },
    )


def _audit_transactions(swaps: DataFrame, gas: DataFrame) -> DataFrame:
    transactions = swaps.groupBy("tx_hash").agg(
        F.expr("count(*) AS swaps"),
        F.expr("min(block_number) < max(block_number) AS split"),
    )
    return _count_violations(
        transactions.join(
            gas.selectExpr("tx_hash", "1 AS gas_rows"), "tx_hash", "full"
        ),
        {
            "no_gas": ("swaps", "gas_rows IS NULL"),
            "split_tx": ("swaps", "split"),
            "orphan_gas": ("gas_rows", "swaps IS NULL"),
        },
    )


def _audit_labels(swaps: DataFrame, labels: DataFrame) -> DataFrame:
    sender_counts = swaps.groupBy(F.expr("sender AS address")).count()
    return _count_violations(
        labels.join(sender_counts, "address", "left"),
        {"unused_label": ("1", "count IS NULL")},
    )


def compute_ingest_lag(swaps: DataFrame, refresh_hour: int = REFRESH_HOUR) -> DataFrame:
    """Return daily ingestion lag statistics in seconds, and how many swaps missed the next refresh."""
    swaps_with_lag = with_block_date(swaps).withColumn(
        "lag", seconds_between("block_time", "created_at")
    )
    next_refresh_expr = (
        f"(unix_date(block_date) + 1L) * {DAY_SECONDS} + {refresh_hour * HOUR_SECONDS}"
    )
    totals = swaps_with_lag.groupBy("block_date").agg(
        F.expr("count(*) AS swaps"),
        F.expr("count_if(created_at IS NULL) AS unstamped"),
        F.expr("max(lag) AS max_lag"),
        F.expr(
            f"count_if(unix_seconds(created_at) >= {next_refresh_expr}) AS missed_run"
        ),
    )
    quantiles = {"median_lag": Fraction(1, 2), "p99_lag": Fraction(99, 100)}
    lag_quantiles = exact_quantiles(swaps_with_lag, ["block_date"], "lag", quantiles)
    return totals.join(lag_quantiles, "block_date", "left").selectExpr(
        "block_date", "swaps", "unstamped", *quantiles, "max_lag", "missed_run"
    )


def sample_transactions(facts: DataFrame, per_stratum: int) -> DataFrame:
    """Return a deterministic sample of transactions, stratified by day and pool, with sampling weights.

    Hashes are effectively random, so taking the smallest ones gives an unbiased sample.
    """
    stratum_columns = ["block_date", "pool_address"]
    transactions = (
        with_block_date(facts)
        .groupBy(*stratum_columns, "tx_hash")
        .agg(F.expr("count(*) AS swaps"))
    )
    stratum_sizes = transactions.groupBy(stratum_columns).agg(
        F.expr("count(*) AS stratum_txs")
    )
    sampled = top_per_group(
        transactions, stratum_columns, ["tx_hash"], per_stratum
    ).drop("place")
    weight = F.expr(f"stratum_txs / least(stratum_txs, {per_stratum})")
    return sampled.join(stratum_sizes, stratum_columns).withColumn("weight", weight)
