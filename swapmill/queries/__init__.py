"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

The queries use fixed values for the dates and limits that the rest of the library takes as arguments,
run jobs in a temporary store, and return ids as hex and amounts as lossless strings. The ``sql``
directory reimplements the exact (non-approximate) queries in plain SQL as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swapmill.queries import (
    estimates,
    exports,
    jobs,
    liquidity,
    lookups,
    networks,
    prices,
    quality,
    reports,
    streams,
    trading,
)

_QUERY_MODULES = (
    jobs,
    exports,
    streams,
    lookups,
    reports,
    quality,
    prices,
    trading,
    liquidity,
    networks,
    estimates,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
