"""Test sketch-based estimates against exact results."""

import math
import random
from datetime import timedelta

import pytest

from swapmill.queries import estimates
from swapmill.queries.sql import equivalent_sql
from tests.compare import run_sql
from tests.rows import (
    address_of,
    utc_ts,
    hash_of,
    pool,
    swap,
    collect_tuples,
    write_dataset,
)

SWAPS_SQL = f"({equivalent_sql('swaps')})"
FACTS_SQL = f"({equivalent_sql('target_swaps')})"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with too many distinct signers per pool for any sketch to store exactly."""
    rng = random.Random(5)
    swaps = [
        swap(
            n,
            time=rng.choice(["02 12", "08 12", "09 12"]),
            pool_address=hash_of(rng.choice(["hooked", "static"])),
            origin=address_of(rng.randrange(90_000)),
            sender=address_of(int(rng.paretovariate(0.2))),
            amount0=int(rng.lognormvariate(10, 2)) + 1,
        )
        for n in range(120_000)
    ]
    token = address_of("T0")
    days = [utc_ts("01 00").date() + timedelta(n) for n in range(9)]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        raw_swaps=swaps,
        pools=[pool("hooked"), pool("static")],
        tokens=[{"address": token, "decimals": 2}],
        token_prices=[
            {"price_date": day, "token_address": token, "price_usd": 3} for day in days
        ],
    )


@pytest.fixture(params=["large_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(sql, data_dir):
    table = run_sql(f"{sql} ORDER BY ALL", data_dir)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def about(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_daily_signers(spark, data_dir):
    sql = f"""SELECT block_date, pool_address, count(*), count(DISTINCT origin),
                     count(DISTINCT tx_hash) FROM {SWAPS_SQL} GROUP BY ALL"""
    assert collect_tuples(estimates.approx_daily_signers(spark, data_dir)) == [
        (*row[:3], *map(about, row[3:])) for row in run_exact_query(sql, data_dir)
    ]


def test_rolling_signers(spark, data_dir):
    sql = f"""SELECT d.pool_address, d.block_date,
                     count(DISTINCT origin) FILTER (s.block_date > d.block_date - 7),
                     count(DISTINCT origin)
              FROM (SELECT DISTINCT pool_address, block_date FROM {FACTS_SQL}) d
              JOIN {FACTS_SQL} s USING (pool_address)
              WHERE s.block_date BETWEEN d.block_date - 29 AND d.block_date GROUP BY ALL"""
    assert collect_tuples(estimates.approx_rolling_signers(spark, data_dir)) == [
        (*row[:2], *map(about, row[2:])) for row in run_exact_query(sql, data_dir)
    ]


def test_swap_size_quantiles(spark, data_dir):
    sql = f"""SELECT pool_address, flow_source, list(volume_usd ORDER BY volume_usd)
              FROM {FACTS_SQL} WHERE volume_usd > 0 GROUP BY ALL"""
    actual = collect_tuples(estimates.approx_swap_size_quantiles(spark, data_dir))
    for row, (*group_key, sizes) in zip(
        actual, run_exact_query(sql, data_dir), strict=True
    ):
        n = len(sizes)
        assert row[:3] == (*group_key, n)
        assert sorted(row[3:]) == list(row[3:])
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                sizes[min_rank - 1] * (1 - 1e-9)
                <= estimate
                <= sizes[max_rank - 1] * (1 + 1e-9)
            )


def test_heavy_senders(spark, data_dir):
    exact_counts = dict(
        run_exact_query(
            f"SELECT sender, count(*) FROM {SWAPS_SQL} GROUP BY ALL", data_dir
        )
    )
    total = sum(exact_counts.values())
    actual = collect_tuples(estimates.approx_heavy_senders(spark, data_dir))
    required, allowed = (
        {s for s, n in exact_counts.items() if n >= share * total}
        for share in (0.01, 0.005)
    )
    senders = {sender for sender, _, _ in actual}
    assert required <= senders <= allowed
    tolerance = max(1, 0.0025 * total)
    assert actual == [
        (s, pytest.approx(exact_counts[s], abs=tolerance), total)
        for s in sorted(senders)
    ]


def test_pool_overlap(spark, data_dir):
    sql = f"SELECT pool_address, list(origin) FROM {FACTS_SQL} WHERE origin IS NOT NULL GROUP BY ALL"
    pool_signers = [
        (address, set(signers)) for address, signers in run_exact_query(sql, data_dir)
    ]
    assert collect_tuples(estimates.approx_pool_overlap(spark, data_dir)) == [
        (pool_a, pool_b, about(len(a & b), len(a | b)), about(len(a | b)))
        for pool_a, a in pool_signers
        for pool_b, b in pool_signers
        if pool_a < pool_b
    ]
