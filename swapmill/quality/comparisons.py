"""Reconciliation of swaps and labels between two sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.ids import to_hex
from swapmill.schemas import FACT_COLUMNS, LOG_KEY

# Columns shared by the feed and the raw swap table.
_FEED_COLUMNS = (
    "amount0",
    "amount1",
    "block_number",
    "block_time",
    "origin",
    "pool_address",
    "sender",
)

# Columns that enrichment adds to a swap.
_ENRICHMENT_COLUMNS = (
    "price0_usd",
    "price1_usd",
    "is_contract",
    "flow_source",
    "hop_index",
    "gas_used",
)


def _outer_join_on_log_key(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join on the log key, with ``columns`` packed into structs ``a`` (left) and ``b`` (right)."""
    struct_expr = f"struct({', '.join(columns)})"
    a = left.selectExpr(*LOG_KEY, f"{struct_expr} AS a")
    b = right.selectExpr(*LOG_KEY, f"{struct_expr} AS b")
    return a.join(b, list(LOG_KEY), "full")


def _diff_rows(
    left: DataFrame, right: DataFrame, columns: Sequence[str], status_expr: str
) -> DataFrame:
    """Return mismatched log keys with ``status_expr`` and, for keys on both sides, the ``differing`` columns."""
    column_diffs = ", ".join(
        f"IF(a.{name} <=> b.{name}, NULL, '{name}')" for name in columns
    )
    differing_expr = (
        f"IF(a IS NULL OR b IS NULL, NULL, concat_ws(',', {column_diffs})) AS differing"
    )
    mismatches = _outer_join_on_log_key(left, right, columns).where(
        "a IS DISTINCT FROM b"
    )
    return mismatches.selectExpr(*LOG_KEY, status_expr, differing_expr)


def reconcile_swaps(feed_swaps: DataFrame, stored_swaps: DataFrame) -> DataFrame:
    """Return the swaps that are missing from the feed or the store, or whose values differ."""
    problem_expr = "IF(b IS NULL, 'missing_in_store', IF(a IS NULL, 'missing_in_feed', 'different'))"
    return _diff_rows(
        feed_swaps, stored_swaps, _FEED_COLUMNS, f"{problem_expr} AS problem"
    )


def diff_export_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the facts that were added, removed or changed between two exports."""
    change_expr = "IF(a IS NULL, 'added', IF(b IS NULL, 'removed', 'changed'))"
    value_columns = [name for name in FACT_COLUMNS if name not in LOG_KEY]
    return _diff_rows(earlier, later, value_columns, f"{change_expr} AS change")


def compare_enrichment(facts: DataFrame, manual_export: DataFrame) -> DataFrame:
    """Count matched swaps, unmatched swaps and enrichment mismatches between the facts and the manual export."""
    joined = _outer_join_on_log_key(
        facts.withColumn("tx_hash", to_hex("tx_hash")),
        manual_export.withColumn("tx_hash", F.col("tx_key")),
        _ENRICHMENT_COLUMNS,
    )
    is_matched = "a IS NOT NULL AND b IS NOT NULL"
    conditions = {
        "matched": is_matched,
        "only_scheduled": "b IS NULL",
        "only_manual": "a IS NULL",
    }
    conditions |= {
        name: f"{is_matched} AND a.{name} IS DISTINCT FROM b.{name}"
        for name in _ENRICHMENT_COLUMNS
    }
    counts = joined.selectExpr(
        *[f"count_if({condition}) AS {name}" for name, condition in conditions.items()]
    )
    return counts.unpivot([], list(conditions), "aspect", "swaps")


def find_label_conflicts(stored_labels: DataFrame, file_labels: DataFrame) -> DataFrame:
    """Return the label file values that an import skips because they conflict with stored values."""
    fields = ("label", "flow_source", "is_contract")
    stack_args = ", ".join(
        f"'{name}', string(a.{name}), string(b.{name})" for name in fields
    )
    joined = stored_labels.alias("a").join(file_labels.alias("b"), "address")
    unpivoted = joined.selectExpr(
        "address", f"stack({len(fields)}, {stack_args}) AS (field, stored, in_file)"
    )
    return unpivoted.where("in_file IS NOT NULL AND stored IS DISTINCT FROM in_file")
