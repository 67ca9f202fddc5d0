"""Helpers for building column expressions and literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnLike = Column | str


def to_column(value: ColumnLike) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def parse_sort_orders(names: Iterable[str]) -> list[ColumnLike]:
    """Convert column names to sort orders, where a leading ``-`` means descending."""
    return [F.desc(name[1:]) if name.startswith("-") else name for name in names]


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, behind a predicate pushdown barrier.

    Spark would otherwise inline their expressions into every downstream filter that references
    them. It does not push those filters through a generator, so a single-row generator emits them.
    """
    row = F.struct([column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so reading it needs no Python worker."""
    structs = F.array(*[F.struct(*[F.lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{ddl}>>"))
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so unions and joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")
