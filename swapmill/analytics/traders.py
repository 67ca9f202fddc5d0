"""Trader analytics: totals, positions and realized gains of senders and signers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.amounts import exact_abs, negate, size
from swapmill.functions.times import utc_date
from swapmill.operators.enrich import with_labels
from swapmill.operators.labels import MAX_PLAIN_CODE_BYTES, named_addresses
from swapmill.operators.ordered import Ordering
from swapmill.operators.ranking import number_rows, top_per_group, top_rows
from swapmill.operators.swaps import SWAP_ORDER, filter_two_sided, with_block_date
from swapmill.scratch import prepare_lookup_table


def compute_trader_totals(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each trader's current flow source, signed sums of both amounts and swap count."""
    totals = facts.groupBy("trader").agg(
        F.expr("sum(amount0) AS sum_amount0"),
        F.expr("sum(amount1) AS sum_amount1"),
        F.expr("count(*) AS swaps"),
    )
    return with_labels(totals, labels).select(
        "trader", "flow_source", *totals.columns[1:]
    )


def get_top_traders(facts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` traders by net token0 paid into the pools."""
    return top_rows(
        compute_trader_totals(facts, labels), ["-sum_amount0", "trader"], limit
    )


def summarize_flow_sources(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total and contract swaps per current flow source. ``place`` is the rank by swap count."""
    totals = (
        with_labels(facts.groupBy("trader").count(), labels)
        .groupBy("flow_source")
        .agg(
            F.expr("sum(count) AS swaps"),
            F.expr("sum(IF(is_contract, count, 0)) AS contract_swaps"),
        )
    )
    ranked = number_rows(totals, [], ["-swaps", "flow_source"])
    return ranked.withColumn("place", F.expr("int(place)"))


def compute_trader_positions(swaps: DataFrame) -> DataFrame:
    """Compute the daily net flow and cumulative holding per sender and token."""
    token_amounts = with_block_date(swaps).selectExpr(
        "sender AS trader",
        "block_date",
        "stack(2, token0, amount0, token1, amount1) AS (token_address, paid)",
    )
    flows = token_amounts.groupBy("trader", "token_address", "block_date").agg(
        negate("sum(paid)").alias("net_flow")
    )
    ordering = Ordering(["trader", "token_address"], ["block_date"])
    return ordering.running_sum(flows, holding="net_flow")


def compute_realized_gains(swaps: DataFrame) -> DataFrame:
    """Compute the FIFO cost and proceeds, in token1, of matched token0 per signer and pool.

    FIFO matching uses the first ``min(bought, sold)`` units of each side. Totals per range-partitioned
    slice locate that cutoff, so a high-volume signer's swaps are only sorted within each slice.
    """
    account_key = ["origin", "pool_address"]
    slice_key = [*account_key, "buys", "slice"]
    trades = filter_two_sided(swaps.where("origin IS NOT NULL")).select(
        *account_key,
        *SWAP_ORDER,
        F.expr("amount0 < 0 AS buys"),
        exact_abs("amount0").alias("units"),
        size("amount1").alias("price"),
    )
    trades, side_ordering = Ordering.by_range(
        trades, [*account_key, "buys"], SWAP_ORDER
    )
    trades = trades.withColumn("slice", side_ordering.slice_by)
    account_window = Window.partitionBy(account_key)
    slice_totals = trades.groupBy(slice_key).agg(F.sum("units").alias("slice_units"))
    slice_totals = slice_totals.withColumns(
        {
            "bought": F.expr("sum(IF(buys, slice_units, 0))").over(account_window),
            "sold": F.expr("sum(IF(buys, 0, slice_units))").over(account_window),
        }
    )
    quotas = (
        Ordering([*account_key, "buys"], ["slice"])
        .running_sum(slice_totals, reached="slice_units")
        .withColumn("quota", F.expr("least(bought, sold) - (reached - slice_units)"))
        .where("quota > 0")
    )
    cumulative = Ordering(slice_key, SWAP_ORDER).running_sum(
        trades.join(quotas, slice_key), upto="units"
    )
    matched_value_sql = "price * double(greatest(least(quota - (upto - units), units), 0)) / double(units)"
    totals = cumulative.groupBy(account_key).agg(
        F.expr("max(least(bought, sold)) AS matched_amount0"),
        F.expr("max(bought - sold) AS open_amount0"),
        F.expr(f"sum({matched_value_sql}) FILTER (WHERE buys) AS cost1"),
        F.expr(f"sum({matched_value_sql}) FILTER (WHERE NOT buys) AS proceeds1"),
    )
    return totals.withColumn("return_ratio", F.try_divide("proceeds1", "cost1"))


def compute_weekly_retention(swaps: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each signer to the week of their first swap."""
    week = F.trunc(utc_date("block_time"), "week")
    signer_weeks = (
        swaps.where("origin IS NOT NULL")
        .groupBy("origin")
        .agg(F.collect_set(week).alias("weeks"))
    )
    cohort_activity = (
        signer_weeks.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(F.expr("count(*) AS active_signers"))
    )
    # Every signer is active in their cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_signers").over(Window.partitionBy("cohort_week"))
    with_cohort_size = cohort_activity.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention", F.expr("active_signers / cohort_size")
    )


def get_top_unlabelled_senders(
    swaps: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the top unlabelled senders by swap count, running costly distinct counts only for them."""
    labelled = named_addresses(labels).withColumnRenamed("address", "sender")
    unlabelled = swaps.groupBy("sender").count().join(labelled, "sender", "left_anti")
    top_senders = prepare_lookup_table(
        top_rows(unlabelled, ["-count", "sender"], limit).drop("count")
    )
    sender_stats = (
        swaps.join(top_senders, "sender")
        .groupBy("place", "sender")
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("count(DISTINCT origin) AS signers"),
            F.expr("count(DISTINCT pool_address) AS pool_count"),
            F.expr("max(block_time) AS last_swap"),
        )
    )
    return sender_stats.withColumn(
        "swap_share", F.col("swaps") / swaps.agg(F.count("*")).scalar()
    )


def group_contracts_by_bytecode(
    lookups: DataFrame, swaps: DataFrame, labels: DataFrame
) -> DataFrame:
    """Group contracts with identical bytecode, identifying each group by its smallest address.

    After deduplicating by address, the bytecode (up to 24 KB) is replaced by its SHA-256 digest.
    """
    bytecodes = lookups.where("code IS NOT NULL").withColumn(
        "code_bytes", F.octet_length("code")
    )
    contracts = (
        top_per_group(bytecodes, ["address"], ["-fetched_at", "-code_bytes", "code"], 1)
        .where(f"code_bytes > {MAX_PLAIN_CODE_BYTES}")
        .selectExpr("address", "code_bytes", "sha2(code, 256) AS digest")
    )
    swap_counts = swaps.groupBy(F.expr("sender AS address")).count()
    return (
        contracts.join(named_addresses(labels), "address", "left")
        .join(swap_counts, "address", "left")
        .groupBy("digest", "code_bytes")
        .agg(
            F.expr("min(address) AS family"),
            F.expr("count(*) AS members"),
            F.expr("count(label) AS named_members"),
            F.expr("coalesce(sum(count), 0) AS swaps"),
        )
        .select("family", "code_bytes", "members", "named_members", "swaps")
    )
