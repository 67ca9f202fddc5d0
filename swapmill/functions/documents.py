"""Strict parsing of JSON strings that may be truncated or malformed."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.functions.columns import ColumnLike, to_column, with_pushdown_barrier

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = f"end_{uuid.uuid4().hex[:16]}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_json(text: ColumnLike, schema: str) -> Column:
    """Parse ``text`` with the given ``schema``. The text must already be known to be valid JSON."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_json_object(
    df: DataFrame, col_name: str, text: ColumnLike, schema: str
) -> DataFrame:
    """Add the struct column ``col_name`` by parsing the JSON in ``text`` with the given ``schema``.

    The struct is null unless the text is exactly one complete JSON object. A field is null if it
    is missing or has a different type, so a ``bigint`` field accepts neither ``"7"`` nor ``7.0``.

    On its own, ``from_json`` ignores trailing content and treats malformed input like an empty
    object. To detect both, the text is wrapped in a two-element array that ends with a sentinel.
    The sentinel's key is random, so the input cannot spoof it.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_END_MARKER}":['),
        to_column(text),
        F.lit(f',{{"{_END_MARKER}":true}}]}}'),
    )
    parsed = parse_json(
        wrapped, f"{_END_MARKER} array<struct<{schema}, {_END_MARKER} boolean>>"
    )

    def unwrap(elements: Column) -> Column:
        is_single_object = (F.size(elements) == 2) & F.get(elements, 1)[_END_MARKER]
        return F.when(is_single_object, F.get(elements, 0).dropFields(_END_MARKER))

    return with_pushdown_barrier(
        df, **{col_name: F.transform(F.array(parsed[_END_MARKER]), unwrap)[0]}
    )


def quote_json_numbers(text: ColumnLike, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys`` in a JSON string so they parse without precision loss."""
    pattern = rf'"({"|".join(keys)})"\s*+:\s*+({_NUMBER_PATTERN})(?=\s*+[,}}])'
    return F.regexp_replace(to_column(text), pattern, '"$1":"$2"')
