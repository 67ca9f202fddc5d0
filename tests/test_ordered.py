"""Compare sliced windows, ranks and quantiles with pure Python reference implementations."""

import math
import random
from fractions import Fraction
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swapmill.operators.ordered import SLICE_POSITIONS, Ordering
from swapmill.operators.ranges import explode_ranges_to_cells, explode_points_to_cells
from swapmill.operators.ranking import (
    exact_quantiles,
    number_rows,
    top_per_group,
    top_rows,
)
from tests.rows import collect_dicts, collect_tuples


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Return skewed test rows: key 0 has most of the rows and key 9 has only one."""
    rng = random.Random(1)
    keys = [0] * 150 + [1] * 30 + [2] * 3 + [9]
    return [
        {
            "key": key,
            "at": position,
            "n": rng.randrange(-9, 9),
            "rare": position if position % 11 == 0 else None,
        }
        for key, position in zip(keys, rng.sample(range(-300, 300), len(keys)))
    ]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("width", [None, 1, 25])
def test_window_results_are_independent_of_slice_width(spark, rows, width, descending):
    ordering = Ordering(
        ["key"], ["at"], width and F.floor(F.col("at") / width), descending
    )
    df = table(spark, rows)
    results = {
        "place": ordering.number(df, "out"),
        "sum": ordering.running_sum(df, out="n"),
        "min": ordering.running_min(df, out="n"),
        "seen": ordering.last_seen(df, out="rare"),
        "previous": ordering.previous(df, out="rare"),
        "following": ordering.following(df, out="at"),
    }
    expected = {name: {} for name in results}
    sorted_rows = sorted(rows, key=itemgetter("key", "at"), reverse=descending)
    for _, group in groupby(sorted_rows, itemgetter("key")):
        positions, numbers, sparse_values = zip(
            *map(itemgetter("at", "n", "rare"), group)
        )
        for name, values in {
            "place": range(1, len(positions) + 1),
            "sum": accumulate(numbers),
            "min": accumulate(numbers, min),
            "seen": accumulate(sparse_values, lambda acc, x: acc if x is None else x),
            "previous": [None, *sparse_values],
            "following": [*positions[1:], None],
        }.items():
            expected[name].update(zip(positions, values))
    assert {
        name: dict(collect_tuples(result_df, "at", "out"))
        for name, result_df in results.items()
    } == expected


@pytest.mark.parametrize(
    ("at", "sliced"), [(SLICE_POSITIONS - 1, False), (SLICE_POSITIONS, True)]
)
def test_by_position_slices_only_when_position_reaches_threshold(spark, at, sliced):
    ordering = Ordering.by_position(
        table(spark, [{"key": 1, "at": at}]), ["key"], ["at"]
    )
    assert (ordering.slice_by is not None) == sliced


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_across_range_partitions(spark, set_conf, rows, keys):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(table(spark, rows), keys, ["-at"])

    def expected_row_number(row):
        group_rows = [
            other for other in rows if all(other[key] == row[key] for key in keys)
        ]
        return sum(other["at"] >= row["at"] for other in group_rows)

    assert dict(collect_tuples(numbered_df, "at", "place")) == {
        row["at"]: expected_row_number(row) for row in rows
    }


def test_top_rows_overall_and_per_group(spark, rows):
    df = table(spark, rows)
    positions_desc = sorted((row["at"] for row in rows), reverse=True)
    assert collect_tuples(top_rows(df, ["-at"], 3), "place", "at") == list(
        enumerate(positions_desc[:3], 1)
    )
    min_by_key = {
        key: min(r["at"] for r in rows if r["key"] == key) for key in (0, 1, 2, 9)
    }
    assert (
        dict(collect_tuples(top_per_group(df, ["key"], ["at"], 1), "key", "at"))
        == min_by_key
    )


@pytest.mark.parametrize("task_rows", [0, 10**6])
def test_quantiles_are_exact_despite_sketch_approximation(spark, task_rows):
    rng = random.Random(2)
    groups = {
        "large": [rng.lognormvariate(0, 3) for _ in range(150_000)],
        "ties": [float(rng.randrange(3)) for _ in range(5000)],
        "pair": [-1.0, 1.0],
        "single": [4.0],
    }
    input_rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    probabilities = {
        "lowest": Fraction(1, 10**6),
        "median": Fraction(1, 2),
        "p99": Fraction(99, 100),
    }
    quantiles_df = exact_quantiles(
        table(spark, input_rows), ["key"], "x", probabilities, task_rows
    )
    assert collect_tuples(quantiles_df) == [
        (
            key,
            len(xs),
            *[sorted(xs)[math.ceil(q * len(xs)) - 1] for q in probabilities.values()],
        )
        for key, xs in sorted(groups.items())
    ]


def test_range_join_matches_point_once_per_containing_range(spark):
    rng = random.Random(3)
    bounds = [-(2**31), 2**31 - 1, 0, 64, *rng.sample(range(-5000, 5000), 12)]
    ranges = [
        {"low": low, "high": high} for low in bounds for high in bounds if low < high
    ]
    points = sorted(
        {max(bound + offset, -(2**31)) for bound in bounds for offset in (-1, 0)}
    )
    range_cells_df = explode_ranges_to_cells(table(spark, ranges), "low", "high")
    joined_df = range_cells_df.join(
        explode_points_to_cells(table(spark, [{"x": x} for x in points]), "x"),
        ["level", "cell"],
    )
    assert collect_tuples(joined_df, "low", "high", "x") == sorted(
        (r["low"], r["high"], x)
        for r in ranges
        for x in points
        if r["low"] <= x < r["high"]
    )
    assert (
        max(
            row["count"]
            for row in collect_dicts(range_cells_df.groupBy("low", "high").count())
        )
        < 150
    )
