"""Exact arithmetic on token amounts, which are integers of up to 38 digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swapmill.functions.columns import ColumnLike, to_column
from swapmill.schemas import AMOUNT_TYPE


def parse_amount(text: ColumnLike) -> Column:
    """Parse ``text`` as an amount, returning null unless it is 1-38 digits with an optional minus sign.

    A plain cast would silently trim whitespace, accept exponents and drop fractional parts.
    """
    text = to_column(text)
    return F.when(text.rlike(r"\A-?[0-9]{1,38}\z"), text.try_cast(AMOUNT_TYPE))


def negate(amount: ColumnLike) -> Column:
    """Negate ``amount`` by subtraction, which is exact. Spark's unary minus keeps only 34 digits."""
    return 0 - to_column(amount)


def exact_abs(amount: ColumnLike) -> Column:
    """Return the exact absolute value. Spark's ``abs`` loses precision beyond 34 digits."""
    amount = to_column(amount)
    return F.when(amount < 0, negate(amount)).otherwise(amount)


def size(amount: ColumnLike) -> Column:
    """Return the absolute value as a double, for rates and valuations."""
    return F.abs(to_column(amount).cast("double"))


def to_token_units(amount: ColumnLike, decimals: ColumnLike) -> Column:
    """Convert the absolute value of an amount from base units to token units."""
    return F.try_divide(size(amount), F.pow(10.0, decimals))


def percent(count: ColumnLike, total: ColumnLike) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to one decimal. Null if ``total`` is 0."""
    percentage = F.try_divide((to_column(count) * 100).cast("decimal(19,0)"), total)
    return percentage.cast("decimal(4,1)")
