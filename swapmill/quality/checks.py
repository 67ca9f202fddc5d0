"""The six data quality checks for a store, and their detailed reports.

Each check returns a single row with ``check_name``, ``status``, ``passed``, the ``observed`` value
and any check-specific metrics.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.amounts import percent
from swapmill.functions.columns import create_literal_df
from swapmill.functions.ids import format_for_display
from swapmill.functions.times import hours_between, utc_date
from swapmill.operators.enrich import with_hop_index
from swapmill.operators.swaps import filter_target_pools, pool_kind
from swapmill.scratch import checkpoint, prepare_lookup_table
from swapmill.store.exports import InvalidExportError, get_export_path, read_export

log = logging.getLogger(__name__)

OK = "ok"
WARN = "warn"
FAIL = "fail"

# Freshness threshold for the latest swap.
MAX_AGE_HOURS = 24

# Fact columns that enrichment may leave unpopulated, keyed by their name in reports.
_ENRICHMENT_COLUMNS = {
    "price0": "price0_usd",
    "price1": "price1_usd",
    "gas": "gas_used",
}

# Aggregates a transaction's hop indices into a comma-separated string, ordered by log index.
_STORED_HOPS_EXPR = (
    "array_join(CAST(sort_array(collect_list(struct(log_index, hop_index))).hop_index"
    " AS array<string>), ',', '')"
)


def _build_check_result(
    name: str, metrics: DataFrame, observed: str, fails: str, warns: str = "false"
) -> DataFrame:
    return metrics.selectExpr(
        f"'{name}' AS check_name",
        f"CASE WHEN {fails} THEN '{FAIL}' WHEN {warns} THEN '{WARN}' ELSE '{OK}' END AS status",
        f"NOT ({fails}) AS passed",
        f"double({observed}) AS observed",
        "*",
    )


def check_swap_counts(swaps: DataFrame, facts: DataFrame) -> DataFrame:
    """Fail if either table is empty. Only warn on fewer facts than swaps, since non-target pools have no facts."""
    combined = swaps.selectExpr("true AS raw").union(facts.selectExpr("false AS raw"))
    counts = combined.selectExpr(
        "count_if(raw) AS raw_swaps", "count_if(NOT raw) AS facts"
    )
    is_empty = "raw_swaps = 0 OR facts = 0"
    return _build_check_result(
        "swap_counts", counts, "facts", fails=is_empty, warns="facts < raw_swaps"
    )


def check_freshness(
    swaps: DataFrame, now: datetime, max_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Fail if there are no swaps or the latest swap is more than ``max_hours`` old."""
    latest = swaps.selectExpr("max(block_time) AS latest_swap")
    metrics = latest.withColumn("age_hours", hours_between("latest_swap", F.lit(now)))
    return _build_check_result(
        "freshness",
        metrics,
        "age_hours",
        fails=f"age_hours IS NULL OR age_hours > {max_hours}",
    )


def check_pool_coverage(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Fail if any target pool has no swaps."""
    counts = target_pool_activity(swaps, pools).selectExpr(
        "count(*) AS target_pools", "count_if(NOT covered) AS uncovered"
    )
    return _build_check_result(
        "pool_coverage", counts, "uncovered", fails="uncovered > 0"
    )


def check_enrichment(facts: DataFrame) -> DataFrame:
    """Count the facts that have both prices and gas. Fail only if there are no facts."""
    is_enriched = " AND ".join(f"{name} > 0" for name in _ENRICHMENT_COLUMNS.values())
    counts = facts.selectExpr(
        "count(*) AS facts", f"count_if({is_enriched}) AS fully_enriched"
    )
    return _build_check_result(
        "enrichment", counts, "fully_enriched", fails="facts = 0"
    )


def check_hop_indices(facts: DataFrame) -> DataFrame:
    """Fail if any transaction's hop indices, in log order, are not consecutive starting from 1."""
    counts = _find_hop_mismatches(facts).selectExpr(
        "count(DISTINCT tx_hash) AS broken_transactions"
    )
    return _build_check_result(
        "hop_indices", counts, "broken_transactions", fails="broken_transactions > 0"
    )


def check_export(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Fail if the export for ``day`` is missing, is unreadable or lacks any of the 15 columns.

    ``missing_columns`` lists the absent columns, and ``records`` is null if the check fails.
    """
    record_count, missing_columns = None, []
    try:
        record_count = read_export(spark, get_export_path(spark, folder, day)).count()
    except InvalidExportError as error:
        missing_columns = error.missing_columns
    except (PySparkException, Py4JJavaError):
        log.exception("the export of %s cannot be read", day)
    metrics = create_literal_df(
        spark,
        [(record_count, ",".join(missing_columns))],
        "records bigint, missing_columns string",
    )
    return _build_check_result(
        "csv_export", metrics, "records", fails="records IS NULL"
    )


def target_pool_activity(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the swap count and latest swap time per target pool, including pools with no swaps."""
    activity = (
        filter_target_pools(swaps, pools)
        .groupBy("pool_address")
        .agg(F.expr("count(*) AS swaps"), F.expr("max(block_time) AS latest_swap"))
    )
    target_pools = pools.where("is_target").select("pool_address", pool_kind())
    return target_pools.join(activity, "pool_address", "left").selectExpr(
        "pool_address",
        "pool_kind",
        "coalesce(swaps, 0) AS swaps",
        "latest_swap IS NOT NULL AS covered",
        "latest_swap",
    )


def pool_freshness(
    swaps: DataFrame, pools: DataFrame, now: datetime, max_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return each target pool's activity with the age of its latest swap and a freshness flag."""
    age_hours = hours_between("latest_swap", F.lit(now))
    is_fresh = F.coalesce(age_hours <= max_hours, F.lit(False))
    return target_pool_activity(swaps, pools).withColumns(
        {"age_hours": age_hours, "fresh": is_fresh}
    )


def enrichment_coverage(facts: DataFrame) -> DataFrame:
    """Return the price and gas coverage of the facts, per day and overall (period 'all')."""
    daily = facts.groupBy(utc_date("block_time").cast("string").alias("day")).agg(
        F.expr("count(*) AS swaps"),
        *[
            F.expr(f"count_if({column} > 0) AS with_{name}")
            for name, column in _ENRICHMENT_COLUMNS.items()
        ],
    )
    count_columns = daily.columns[1:]
    # Add a row of zeros so that the 'all' period is present even when there are no facts.
    zero_row = facts.sparkSession.sql(
        f"SELECT 'all', {', '.join('0L' for _ in count_columns)}"
    )
    periods = daily.selectExpr(
        "explode(array(day, 'all')) AS period", *count_columns
    ).union(zero_row)
    totals = periods.groupBy("period").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return totals.withColumns(
        {
            f"pct_{name}": percent(f"with_{name}", "swaps")
            for name in _ENRICHMENT_COLUMNS
        }
    )


def find_invalid_hop_sequences(facts: DataFrame) -> DataFrame:
    """Return the transactions with incorrect hop indices, along with their stored hop sequence."""
    mismatch_counts = (
        _find_hop_mismatches(facts)
        .groupBy("tx_hash")
        .agg(F.expr("count(*) AS wrong_hops"))
    )
    return (
        facts.join(mismatch_counts, "tx_hash")
        .groupBy("tx_hash")
        .agg(
            F.expr("count(*) AS swap_count"),
            F.expr("max(wrong_hops) AS wrong_hops"),
            F.expr(f"{_STORED_HOPS_EXPR} AS stored_hops"),
        )
    )


def validation_details(
    swaps: DataFrame, facts: DataFrame, pools: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return detailed check metrics as ``hits`` out of ``total`` per ``section`` and ``item``.

    The sections report facts versus raw swaps for each target ``pool``, price and gas ``coverage``,
    contract swaps per ``flow_source``, and correct hop indices in the ``top_n`` largest transactions
    (``largest_tx``) and in every transaction with an incorrect index (``broken_tx``).
    """
    pool_counts = pools.where("is_target").select("pool_address", pool_kind())
    for name, df in (("total", swaps), ("hits", facts)):
        counts = (
            filter_target_pools(df, pools)
            .groupBy("pool_address")
            .agg(F.count("*").alias(name))
        )
        pool_counts = pool_counts.join(counts, "pool_address", "left").fillna(0, name)
    coverage_exprs = [
        f"count_if({name} > 0) AS {name}" for name in _ENRICHMENT_COLUMNS.values()
    ]
    coverage = facts.selectExpr("count(*) AS total", *coverage_exprs).unpivot(
        "total", None, "item", "hits"
    )
    flow_source_counts = facts.groupBy("flow_source").agg(
        F.expr("count(*) AS total"), F.expr("count_if(is_contract) AS hits")
    )
    sections = [
        format_for_display(_collect_hop_details(facts, top_n)),
        format_for_display(pool_counts).selectExpr(
            "'pool'", "pool_address", "total", "hits", "pool_kind"
        ),
        coverage.selectExpr("'coverage'", "item", "total", "hits", "NULL"),
        flow_source_counts.selectExpr(
            "'flow_source'", "flow_source", "total", "hits", "NULL"
        ),
    ]
    details = reduce(DataFrame.union, sections).toDF(
        "section", "item", "total", "hits", "detail"
    )
    return details.select(
        "section",
        "item",
        "total",
        "hits",
        percent("hits", "total").alias("pct"),
        "detail",
    )


def _collect_hop_details(facts: DataFrame, top_n: int) -> DataFrame:
    correct_hops = F.expr("count_if(hop_index = true_hop) AS hits")
    counts = (
        with_hop_index(facts, "true_hop")
        .groupBy("tx_hash")
        .agg(F.expr("count(*) AS total"), correct_hops)
    )
    counts = checkpoint(counts.where("total > 1 OR hits < total"))
    largest_txs = (
        counts.where("total > 1").orderBy(F.desc("total"), "tx_hash").limit(top_n)
    )
    invalid_txs = counts.where("hits < total").selectExpr("'broken_tx' AS section", "*")
    tx_lookup = prepare_lookup_table(
        invalid_txs.union(largest_txs.selectExpr("'largest_tx'", "*"))
    )
    return (
        facts.join(tx_lookup, "tx_hash")
        .groupBy(tx_lookup.columns)
        .agg(F.expr(f"{_STORED_HOPS_EXPR} AS detail"))
    )


def _find_hop_mismatches(facts: DataFrame) -> DataFrame:
    return with_hop_index(facts, "true_hop").where(
        "hop_index IS DISTINCT FROM true_hop"
    )
