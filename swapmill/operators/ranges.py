"""Helpers for expressing an integer point-in-range join as an equi-join.

Integers are bucketed into hierarchical cells of width 1, 8, 64 and so on. A range decomposes into a
few disjoint cells, and a point belongs to one cell per level. A point is in a range if and only if
they share a cell, so a sum over all ranges containing a point becomes an aggregation by cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_BITS_PER_LEVEL = 3
_FAN_OUT = 1 << _BITS_PER_LEVEL
_TOP_LEVEL = 32 // _BITS_PER_LEVEL


def explode_ranges_to_cells(
    ranges: DataFrame, lower_col: str, upper_col: str
) -> DataFrame:
    """Explode each range into one row per covering ``level`` and ``cell``.

    The bounds are 32-bit integers; ``lower_col`` is inclusive and ``upper_col`` is exclusive.
    """
    cell_width = f"shiftleft(1L, {_BITS_PER_LEVEL} * level)"
    levels = ranges.selectExpr(
        "*", f"explode(sequence(0, {_TOP_LEVEL})) AS level"
    ).selectExpr(
        "*",
        f"ceil({lower_col} / {cell_width}) AS _start",
        f"floor({upper_col} / {cell_width}) AS _stop",
    )
    boundary_cells = (
        f"array_union(sequence(_start, least(_start + {_FAN_OUT}, _stop) - 1),"
        f" sequence(greatest(_stop - {_FAN_OUT}, _start), _stop - 1))"
    )
    cells = levels.where("_start < _stop").selectExpr(
        "*", f"explode({boundary_cells}) AS cell"
    )
    parent_start = f"(cell - pmod(cell, {_FAN_OUT}))"
    parent_exceeds_range = (
        f"{parent_start} < _start OR {parent_start} + {_FAN_OUT} > _stop"
    )
    return cells.where(parent_exceeds_range).drop("_start", "_stop")


def explode_points_to_cells(points: DataFrame, point_col: str) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``cell`` that contains it."""
    levels = points.selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
    return levels.selectExpr(
        "*",
        f"shiftright(CAST({point_col} AS bigint), {_BITS_PER_LEVEL} * level) AS cell",
    )


def with_cell_bounds(cells: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    """Add each cell's bounds as ``lower_col`` (inclusive) and ``upper_col`` (exclusive)."""
    return cells.selectExpr(
        "*",
        f"shiftleft(cell, {_BITS_PER_LEVEL} * level) AS {lower_col}",
        f"shiftleft(cell + 1, {_BITS_PER_LEVEL} * level) AS {upper_col}",
    )
