"""Window functions for heavily skewed keys.

A standard window sends every row of a key to one task. Here each key's rows are split into
contiguous slices in sort order and each slice is its own window partition. Only one or two rows
per slice enter a window over the whole key. The results are identical to a standard window's.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swapmill.functions.columns import ColumnLike, to_column
from swapmill.scratch import checkpoint

# Number of log indexes or ticks per slice. Real-world values all fall in the two slices around 0.
SLICE_POSITIONS = 1 << 20

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window specification with non-null partition ``keys`` and a total ``order`` within each key.

    ``slice_by`` must be non-decreasing in sort order. If omitted, each key is a single slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column | None = None
    descending: bool = False

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Ordering:
        """Create an ordering whose first sort column is an integer that is unique within each key.

        If all its values are small, no key can have many rows and slicing is skipped. On a
        Parquet table, that check is answered from the file statistics.
        """
        position_col = order[0]
        out_of_range = df.where(
            f"{position_col} < {-SLICE_POSITIONS} OR {position_col} >= {SLICE_POSITIONS}"
        )
        if out_of_range.isEmpty():
            return cls(keys, order)
        return cls(keys, order, F.expr(f"floor({position_col} / {SLICE_POSITIONS})"))

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[DataFrame, Ordering]:
        """Return a range-partitioned checkpoint of ``df`` and the ordering that applies to it.

        Use this when no column bounds the number of rows per key. Range partitioning on the keys
        and all sort columns produces balanced partitions, which become the slices. This scans
        ``df`` twice and adds a ``_range`` column.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
        return checkpoint(partitioned), cls(keys, order, F.col("_range"))

    def reversed(self) -> Ordering:
        """Return this ordering with the sort direction reversed."""
        return Ordering(self.keys, self.order, self.slice_by, not self.descending)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key can be large, so later per-key operations avoid a shuffle."""
        return df.repartition(*self.keys) if self.slice_by is None else df

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        if self.slice_by is None:
            return df.withColumn(output_col, F.row_number().over(self._window()))
        return self.running_sum(df, **{output_col: "1"}).withColumn(
            output_col, F.col(output_col).cast("int")
        )

    def running_sum(self, df: DataFrame, **exprs: ColumnLike) -> DataFrame:
        """Add the running sum of each expression, including the current row. Values must not be null."""
        return self._accumulate(
            df,
            exprs,
            running=F.sum,
            per_slice=F.sum,
            combine=lambda current, preceding: current
            + F.coalesce(preceding, F.lit(0)),
        )

    def running_min(self, df: DataFrame, **exprs: ColumnLike) -> DataFrame:
        """Add the running minimum of each expression, including the current row."""
        return self._accumulate(
            df, exprs, running=F.min, per_slice=F.min, combine=F.least
        )

    def last_seen(self, df: DataFrame, **exprs: ColumnLike) -> DataFrame:
        """Forward-fill each expression with its last non-null value, including the current row."""
        last_by = F.min_by if self.descending else F.max_by
        sort_key = F.struct(*self.order)
        return self._accumulate(
            df,
            exprs,
            running=lambda value: F.last(value, ignorenulls=True),
            per_slice=lambda value: last_by(value, F.when(value.isNotNull(), sort_key)),
            combine=F.coalesce,
        )

    def previous(self, df: DataFrame, **exprs: ColumnLike) -> DataFrame:
        """Add each expression's value from the previous row (``lag``); null on a key's first row."""
        columns = {name: to_column(expr) for name, expr in exprs.items()}
        if self.slice_by is None:
            key_window = self._window()
            return df.withColumns(
                {n: F.lag(c).over(key_window) for n, c in columns.items()}
            )
        slice_window = self._window(_SLICE_COLUMN)
        marker = F.lit(1)
        lagged = df.withColumn(_SLICE_COLUMN, self.slice_by).withColumns(
            {
                "_first": F.lag(marker).over(slice_window).isNull(),
                "_last": F.lead(marker).over(slice_window).isNull(),
                **{n: F.lag(c).over(slice_window) for n, c in columns.items()},
            }
        )
        # Move each slice's first and last rows into one window partition per key, so that lag can
        # cross slice boundaries. All other rows stay in their slices.
        lagged = lagged.withColumn(
            _SLICE_COLUMN, F.expr(f"IF(_first OR _last, NULL, {_SLICE_COLUMN})")
        )
        is_first = F.col("_first")
        return lagged.withColumns(
            {
                n: F.when(is_first, F.lag(c).over(slice_window)).otherwise(F.col(n))
                for n, c in columns.items()
            }
        ).drop(_SLICE_COLUMN, "_first", "_last")

    def following(self, df: DataFrame, **exprs: ColumnLike) -> DataFrame:
        """Add each expression's value from the next row (``lead``); null on a key's last row."""
        return self.reversed().previous(df, **exprs)

    def _window(
        self, *extra_keys: str, order: Sequence[str] | None = None
    ) -> WindowSpec:
        order_cols = order or self.order
        sort_orders = (
            [F.desc(name) for name in order_cols] if self.descending else order_cols
        )
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*sort_orders)

    def _accumulate(
        self,
        df: DataFrame,
        exprs: Mapping[str, ColumnLike],
        running: Callable[[Column], Column],
        per_slice: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute a running aggregate per slice, then ``combine`` it with the preceding slices' aggregate."""
        columns = {name: to_column(expr) for name, expr in exprs.items()}
        if self.slice_by is None:
            running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
            return df.withColumns(
                {n: running(c).over(running_window) for n, c in columns.items()}
            )
        sliced = df.withColumn(_SLICE_COLUMN, self.slice_by)
        slice_key = [*self.keys, _SLICE_COLUMN]
        slice_aggs = sliced.groupBy(slice_key).agg(
            *[per_slice(c).alias(n) for n, c in columns.items()]
        )
        prefix_window = self._window(order=[_SLICE_COLUMN]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = F.struct(
            [running(F.col(n)).over(prefix_window).alias(n) for n in columns]
        )
        with_prefix = sliced.join(
            slice_aggs.select(*slice_key, prefix_aggs.alias("_earlier")), slice_key
        )
        running_window = self._window(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return with_prefix.withColumns(
            {
                n: combine(running(c).over(running_window), F.col(f"_earlier.{n}"))
                for n, c in columns.items()
            }
        ).drop(_SLICE_COLUMN, "_earlier")
