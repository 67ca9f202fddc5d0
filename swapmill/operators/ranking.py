"""Top-k, row numbers and exact quantiles that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.columns import parse_sort_orders
from swapmill.operators.ordered import Ordering
from swapmill.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_aggregate,
    prepare_lookup_table,
)

# Number of narrow rows that a single task can sort quickly.
ROWS_PER_TASK = 250_000

# The rank error of an approximate quantile is at most the group's row count divided by this value.
_SKETCH_ACCURACY = 2000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY

# ``monotonically_increasing_id`` starts each partition at its partition index times this value.
_IDS_PER_PARTITION = 1 << 33


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``place``. Prefix a column with ``-`` to sort descending."""
    sort_orders = parse_sort_orders(order_by)
    row_number = F.row_number().over(Window.orderBy(*sort_orders))
    return df.orderBy(*sort_orders).limit(limit).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked in ``place``.

    Spark also applies the limit before the shuffle, so even a heavily skewed group shuffles at
    most ``limit`` rows from each task.
    """
    window = Window.partitionBy(*keys).orderBy(*parse_sort_orders(order_by))
    return df.withColumn("place", F.row_number().over(window)).where(
        f"place <= {limit}"
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Intended for a few, possibly huge, groups.

    A global sort range-partitions each group across many partitions. The row number is then derived
    from the row's position in its partition and the group's row counts in the preceding partitions.
    """
    position_exprs = [
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _row",
    ]
    sorted_df = checkpoint(
        df.orderBy(*keys, *parse_sort_orders(order_by)).selectExpr("*", *position_exprs)
    )
    range_key = [*keys, "_range"]
    range_stats = sorted_df.groupBy(range_key).agg(
        F.min("_row").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("n")
    offsets = range_stats.select(
        *range_key, (preceding_count - F.col("first") + 1).alias("_shift")
    )
    with_offsets = sorted_df.join(prepare_lookup_table(offsets), range_key)
    return with_offsets.selectExpr(*df.columns, "_row + _shift AS place")


def sessionize_rows(
    df: DataFrame, order_by: Sequence[str], starts: str
) -> tuple[DataFrame, DataFrame]:
    """Return the session start rows and the remaining rows, each with a session ID in ``stretch``.

    ``starts`` is a SQL predicate that must never be null. In sort order, the ID increases at every
    row that matches it. It also increases at every range partition boundary, so no session spans
    multiple tasks and no further shuffle is needed.
    """
    row_id = "monotonically_increasing_id()"
    sorted_df = checkpoint(df.orderBy(*order_by).selectExpr("*", f"{row_id} AS _row"))
    start_rows = sorted_df.where(starts).selectExpr(
        *df.columns, f"{row_id} + 1 AS stretch"
    )
    # A row's index among all rows minus its index among non-start rows is the number of preceding starts.
    session_id_expr = f"_row - {row_id} % {_IDS_PER_PARTITION} AS stretch"
    return start_rows, sorted_df.where(f"NOT ({starts})").selectExpr(
        *df.columns, session_id_expr
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    max_rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the count ``n`` and each named exact quantile of the non-null values in each group.

    Quantile q is the value at rank ceil(q * n) in ascending order. A quantile sketch first finds
    lower and upper bounds that are guaranteed to contain it. A second scan counts the rows below
    the bounds and the rows for each distinct value within them, so only that narrow interval is
    sorted. If the interval may still exceed ``max_rows_per_task``, it is bucketed by value.
    """
    values = df.selectExpr(*keys, f"{value_col} AS value").where("value IS NOT NULL")
    bounds, (group_count, max_group_size) = checkpoint_and_aggregate(
        _estimate_quantile_bounds(values, keys, quantiles),
        F.expr("array(count(*), coalesce(max(n), 0))"),
    )
    counts = (
        values.join(broadcast_if_small(bounds, group_count), list(keys))
        .selectExpr(*keys, "n", "value", "inline(brackets)")
        .where("value <= high")
        .withColumn("value", F.expr("greatest(value, low)"))
        .groupBy(*keys, "n", "quantile", "wanted", "low", "high", "value")
        .count()
    )
    bucket = F.expr("coalesce(width_bucket(value, low, high, 4096), 0)")
    fits_in_task = 3 * _BRACKET_MARGIN * max_group_size <= max_rows_per_task
    ordering = Ordering(
        [*keys, "quantile"], ["value"], None if fits_in_task else bucket
    )
    candidates = ordering.running_sum(counts, last_place="count").where(
        "last_place >= wanted"
    )
    quantile_aggs = [
        F.expr(f"min(IF(quantile = '{name}', value, NULL)) AS {name}")
        for name in quantiles
    ]
    return candidates.groupBy(*keys, "n").agg(*quantile_aggs)


def _estimate_quantile_bounds(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the target rank (``wanted``) and ``low`` and ``high`` bounds per group and quantile."""
    margins = (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    percentiles = [
        min(max(q + margin, 0.0), 1.0) for q in quantiles.values() for margin in margins
    ]
    estimates = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", percentiles, _SKETCH_ACCURACY).alias("at"),
    )
    bound_exprs = [
        f"struct('{name}' AS quantile, at[{2 * i}] AS low, at[{2 * i + 1}] AS high,"
        f" (n * {q.numerator} + {q.denominator - 1}) DIV {q.denominator} AS wanted)"
        for i, (name, q) in enumerate(quantiles.items())
    ]
    return estimates.selectExpr(
        *keys, "n", f"array({', '.join(bound_exprs)}) AS brackets"
    )
