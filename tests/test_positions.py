"""Test the results and shuffle behavior of the seen liquidity and value locked queries on synthetic pools."""

import random

import pytest

from swapmill.analytics import positions
from swapmill.operators.ordered import Ordering
from swapmill.queries.liquidity import (
    pool_value_locked,
    position_returns,
    reconcile_liquidity,
)
from swapmill.queries.sql import equivalent_sql
from swapmill.schemas import AMOUNT_TYPE
from tests.compare import assert_matches_sql
from tests.rows import (
    address_of,
    utc_ts,
    hash_of,
    pool,
    swap,
    collect_tuples,
    write_dataset,
)


def make_liquidity_change(tx, block, lower, upper, delta, **overrides):
    position = {
        "provider": address_of("provider"),
        "tick_lower": lower,
        "tick_upper": upper,
    }
    return (
        swap(tx, block_number=block, tick=0, liquidity_delta=delta, **position)
        | overrides
    )


def make_swap_state(tx, block, tick, **overrides):
    return (
        swap(tx, block_number=block, tick=tick, fee_ppm=3000, active_liquidity=5)
        | overrides
    )


@pytest.mark.parametrize("spacing", [1, 7, 60])
def test_skewed_pool_is_looked_up_per_segment_and_split_across_tasks(
    spark, tmp_path, set_conf, monkeypatch, spacing
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(8)
    original_running_sum = Ordering.running_sum
    lookup_counts = []
    window_sizes = []

    def spy_running_sum(ordering, df, **kwargs):
        if "cell" in ordering.keys:
            lookup_counts.append(df.where("is_swap").count())
        slice_cols = [] if ordering.slice_by is None else [ordering.slice_by]
        window_sizes.extend(
            row["count"]
            for row in df.groupBy(*ordering.keys, *slice_cols).count().collect()
        )
        return original_running_sum(ordering, df, **kwargs)

    changes = [(-9, 3, 50), (-2, 70, 4), (-9, 3, -20), (-600, 0, 1)]
    data_dir = write_dataset(
        tmp_path,
        liquidity_changes=[
            make_liquidity_change(n, n // 2, lower * spacing, upper * spacing, delta)
            for n, (lower, upper, delta) in enumerate(changes)
        ],
        swap_states=[
            make_swap_state(n, n % 3, rng.randrange(-10 * spacing, 5 * spacing))
            for n in range(3000)
        ],
    )
    monkeypatch.setattr(Ordering, "running_sum", spy_running_sum)
    assert_matches_sql(
        reconcile_liquidity(spark, data_dir),
        equivalent_sql("reconcile_liquidity"),
        data_dir,
    )
    assert 0 < sum(lookup_counts) < 500 and max(window_sizes) < 750


def test_seen_liquidity_handles_edge_cases(spark, tmp_path):
    large_delta = 9 * 10**37
    other_pool = {"pool_address": hash_of("static")}
    changes = [
        *[make_liquidity_change("twice", 5, -60, 60, 7)] * 2,
        make_liquidity_change("reversed", 1, 60, -60, 100),
        make_liquidity_change("no pool", 1, -60, 60, 100, pool_address=None),
        make_liquidity_change("no delta", 1, -60, 60, None),
        make_liquidity_change("no block", None, 120, 180, 3),
        make_liquidity_change("unfunded", 1, -120, 120, -1),
        make_liquidity_change("low", 1, -1, 0, large_delta, **other_pool),
        make_liquidity_change("high", 1, 0, 1, large_delta, **other_pool),
    ]
    cases = [
        (make_swap_state("before", 4, 0), 0),
        (make_swap_state("twice", 5, 0), 7),
        (make_swap_state("at lower", 6, -60), 7),
        (make_swap_state("below", 6, -61), 0),
        (make_swap_state("at upper", 6, 60), 0),
        (make_swap_state("far off", 6, 2**31 - 1), 0),
        (make_swap_state("without tick", 6, None), 0),
        (make_swap_state("without pool", 6, 0, pool_address=None), 0),
        (make_swap_state("without block", None, 120, log_index=1), 3),
        (
            make_swap_state(
                "without positions", 6, 0, pool_address=hash_of("unlisted")
            ),
            0,
        ),
        (make_swap_state("in low", 6, -1, **other_pool), large_delta),
        (make_swap_state("in high", 6, 0, **other_pool), large_delta),
    ]
    data_dir = write_dataset(
        tmp_path, liquidity_changes=changes, swap_states=[row for row, _ in cases]
    )
    actual = collect_tuples(
        reconcile_liquidity(spark, data_dir), "tx_hash", "seen_liquidity"
    )
    assert actual == sorted(
        (row["tx_hash"].hex(), str(expected)) for row, expected in cases
    )


@pytest.mark.parametrize(
    ("odd", "seen"),
    [
        (
            [make_swap_state("again", 2, 0), make_swap_state("again", 2, 0)],
            ["14", "14"],
        ),
        ([make_swap_state("again", 0, 0), make_swap_state("again", 2, 0)], ["7", "7"]),
        (
            [
                make_swap_state("no hash", 2, 0, tx_hash=None),
                make_swap_state("no index", 2, 0, log_index=None),
            ],
            ["0", "0"],
        ),
    ],
)
def test_seen_liquidity_is_aggregated_by_log_key(spark, tmp_path, odd, seen):
    data_dir = write_dataset(
        tmp_path,
        liquidity_changes=[make_liquidity_change("deposit", 1, -60, 60, 7)],
        swap_states=[*odd, make_swap_state("own", 2, 0)],
    )
    assert collect_tuples(reconcile_liquidity(spark, data_dir), "seen_liquidity") == [
        (n,) for n in [*seen, "7"]
    ]


def test_out_of_range_position_keeps_liquidity_and_earns_no_fees(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        liquidity_changes=[make_liquidity_change("deposit", 1, -60, 60, 7)],
        swap_states=[make_swap_state("outside", 2, 600)],
    )
    assert collect_tuples(
        position_returns(spark, data_dir), "liquidity", "fees0", "fees1"
    ) == [("7", 0.0, 0.0)]


def test_daily_fees_avoid_shuffling_exact_amounts_and_handle_edge_cases(
    spark, tmp_path, monkeypatch
):
    original_with_seen_liquidity = positions.with_seen_liquidity
    column_types = []
    tokens = ("T0", "T1")

    def spy_with_seen_liquidity(swaps, changes):
        column_types.extend(dtype for _, dtype in swaps.dtypes)
        return original_with_seen_liquidity(swaps, changes)

    data_dir = write_dataset(
        tmp_path,
        liquidity_changes=[make_liquidity_change("twice", 1, -60, 60, 7)] * 2,
        swap_states=[
            make_swap_state("usual", 2, 0, active_liquidity=70),
            make_swap_state("less reported", 3, 0),
            make_swap_state("none reported", 4, 0, active_liquidity=None),
            make_swap_state(
                "no fee", 5, 0, fee_ppm=None, block_time=utc_ts("11 00:00")
            ),
            make_swap_state(
                "both paid in", 6, 0, amount1=50, block_time=utc_ts("13 23:59")
            ),
            make_swap_state(
                "huge",
                7,
                0,
                amount0=10**37 + 1,
                active_liquidity=10**37 + 3,
                block_time=utc_ts("14 00:00"),
            ),
            make_swap_state("out of range", 8, 60, block_time=utc_ts("15 00:00")),
            make_swap_state("unlisted", 9, 0, pool_address=hash_of("unlisted")),
        ],
        pools=[pool("hooked")],
        tokens=[{"address": address_of(name), "decimals": 0} for name in tokens],
        token_prices=[
            {
                "price_date": utc_ts("10 00").date(),
                "token_address": address_of(name),
                "price_usd": 2,
            }
            for name in tokens
        ],
    )
    monkeypatch.setattr(positions, "with_seen_liquidity", spy_with_seen_liquidity)
    assert_matches_sql(
        pool_value_locked(spark, data_dir),
        equivalent_sql("pool_value_locked"),
        data_dir,
    )
    assert column_types and not {AMOUNT_TYPE, "timestamp"} & set(column_types)
