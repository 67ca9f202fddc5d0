"""Enforce the column constraints that Parquet does not: types, defaults, NOT NULL and lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.functions.amounts import parse_amount
from swapmill.functions.ids import from_hex
from swapmill.schemas import AMOUNT_TYPE, Field, TableSpec


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project typed rows onto the schema in ``spec``. A null in a required column fails the job."""
    input_columns = set(df.columns)

    def build_select_expr(field: Field) -> str:
        expr = f"CAST({field.name if field.name in input_columns else field.default} AS {field.type})"
        if field.required:
            expr = (
                f"coalesce({expr}, raise_error('{spec.name}.{field.name} is required'))"
            )
        return f"{expr} AS {field.name}"

    return df.selectExpr(*map(build_select_expr, spec.fields))


def split_by_schema(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Validate typed or string input against ``spec`` and return the valid and rejected rows.

    Valid rows are cast to the table's schema. Rejected rows keep their original values and
    gain a ``reason`` column that names the first invalid column.
    """
    dtypes = dict(df.dtypes)
    cast_values = {field: _try_cast_field(field, dtypes) for field in spec.fields}
    reason = F.coalesce(
        *[_field_error(field, value, dtypes) for field, value in cast_values.items()]
    )
    valid_df = df.where(reason.isNull()).select(
        [v.alias(f.name) for f, v in cast_values.items()]
    )
    return valid_df, df.withColumn("reason", reason).where("reason IS NOT NULL")


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast string columns to the types in ``spec``. A malformed value fails the job."""
    dtypes = dict(df.dtypes)

    def cast_or_raise(field: Field) -> Column:
        error_expr = f"raise_error(concat('malformed {field.name}: ', {field.name}))"
        return F.coalesce(
            _try_cast_field(field, dtypes),
            F.expr(f"IF({field.name} IS NULL, NULL, {error_expr})"),
        )

    return df.withColumns(
        {f.name: cast_or_raise(f) for f in spec.fields if f.name in dtypes}
    )


def _try_cast_field(field: Field, dtypes: dict[str, str]) -> Column:
    """Cast the field to its declared type, returning null if the cast fails."""
    if field.name not in dtypes:
        return F.expr(f"CAST({field.default} AS {field.type})")
    if dtypes[field.name] == field.type:
        return F.col(field.name)
    if field.type == "binary":
        return from_hex(field.name)
    if field.type == AMOUNT_TYPE:
        return parse_amount(f"CAST({field.name} AS string)")
    return F.expr(f"try_cast({field.name} AS {field.type})")


def _field_error(field: Field, value: Column, dtypes: dict[str, str]) -> Column:
    is_present = F.col(field.name).isNotNull() if field.name in dtypes else F.lit(False)
    error = F.when(is_present & value.isNull(), f"{field.name}: malformed")
    if field.required:
        error = error.when(value.isNull(), f"{field.name}: missing")
    if field.max_length:
        error = error.when(
            F.length(value) > field.max_length, f"{field.name}: too long"
        )
    return error
