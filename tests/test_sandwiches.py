"""Test sandwich attack detection and its candidate pre-filtering on synthetic swaps."""

import random

from swapmill.operators.ordered import Ordering
from swapmill.queries.sql import equivalent_sql
from swapmill.queries.trading import sandwiched_swaps
from tests.compare import assert_matches_sql
from tests.rows import address_of, hash_of, swap, collect_tuples, write_dataset


def make_trade(block, log_index, signer, side, **overrides):
    origin = signer and address_of(signer)
    row = swap(
        (block, log_index, signer),
        log_index,
        block_number=block,
        origin=origin,
        amount0=side,
        amount1=-side,
    )
    return row | overrides


def make_sandwich(block, **overrides):
    legs = [(1, "bot", 1), (2, "victim", 1), (3, "bot", -1)]
    return [make_trade(block, *leg, **overrides) for leg in legs]


ONE_WAY_TRADES = [
    make_trade(100 + n // 4, n % 4, f"signer {n % 2}", 1 if n % 2 else -1)
    for n in range(400)
]


def test_only_swaps_near_a_direction_reversal_get_row_numbers(
    spark, tmp_path, monkeypatch
):
    original_by_range = Ordering.by_range
    candidate_counts = []

    def spy_by_range(df, *args):
        candidate_counts.append(df.count())
        return original_by_range(df, *args)

    non_candidates = [
        make_trade(1, 0, "early", 1),
        make_trade(1, 4, "late", 1),
        make_trade(2, 0, None, 1),
        make_trade(2, 2, None, -1),
    ]
    data_dir = write_dataset(
        tmp_path, raw_swaps=[*ONE_WAY_TRADES, *non_candidates, *make_sandwich(1)]
    )
    monkeypatch.setattr(Ordering, "by_range", spy_by_range)
    assert collect_tuples(
        sandwiched_swaps(spark, data_dir), "block_number", "log_index"
    ) == [(1, 2)]
    assert candidate_counts == [3]


def test_sandwich_detection_handles_edge_cases(spark, tmp_path):
    rows = [
        *make_sandwich(1) * 2,
        *make_sandwich(None) * 40,
        *make_sandwich(2, pool_address=None),
        *make_sandwich(3, origin=None),
        *make_sandwich(4, tx_hash=hash_of("one transaction")),
        *[
            make_trade(5, 1, "bot", 1),
            make_trade(5, 2, None, 1),
            make_trade(5, 3, "bot", -1),
            make_trade(5, None, "bot", -1),
        ],
        *[
            make_trade(6, 1, "bot", 1),
            make_trade(6, 1, "tied", 1),
            make_trade(6, 3, "tied", 1),
            make_trade(6, 3, "bot", -1),
        ],
        *[*make_sandwich(7), make_trade(7, 2, "bot", 0)],
    ]
    result_df = sandwiched_swaps(
        spark, write_dataset(tmp_path, raw_swaps=[*ONE_WAY_TRADES, *rows])
    )
    log_positions = collect_tuples(
        result_df, "block_number", "front_log_index", "log_index", "back_log_index"
    )
    assert log_positions == [(block, 1, 2, 3) for block in (1, 1, 5, 7)]


def test_overlapping_sandwiches_in_small_and_large_blocks(spark, tmp_path):
    rng = random.Random(9)
    rows = [
        make_trade(
            n % 60 if n % 5 else 0,
            rng.randrange(30),
            rng.choice([None, *"abcdef"]),
            rng.choice([1, -1]),
            tx_hash=hash_of(n),
            pool_address=hash_of(rng.randrange(2)),
        )
        for n in range(1200)
    ]
    data_dir = write_dataset(tmp_path, raw_swaps=rows)
    result_df = sandwiched_swaps(spark, data_dir)
    assert_matches_sql(result_df, equivalent_sql("sandwiched_swaps"), data_dir)
    assert set(collect_tuples(result_df, "block_number = 0")) == {(False,), (True,)}
