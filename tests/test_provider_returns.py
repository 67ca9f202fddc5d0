"""Test liquidity provider returns against an event-by-event replay of the pool."""

import random
from collections import Counter

import pytest

from swapmill.queries.common import FEED_SCOPE
from swapmill.queries.liquidity import liquidity_provider_returns, position_returns
from swapmill.queries.sql import equivalent_sql
from swapmill.sources.feed import (
    POSITION_KEY,
    get_known_pools,
    liquidity_changes,
    valid_swaps,
)
from swapmill.sources.tables import Dataset
from tests.compare import run_sql
from tests.rows import (
    address_of,
    utc_ts,
    make_event,
    hash_of,
    liquidity_params,
    pool,
    collect_dicts,
    swap_params,
    collect_tuples,
    write_dataset,
)


def test_fees_accrue_to_positions_in_range_at_swap_time(spark, tmp_path):
    rng = random.Random(7)
    tick_spacings = {"hooked": 60, "static": 1}
    events = []
    position_liquidity = Counter()
    expected_fees = {}
    for n in range(600):
        pool_name = rng.choice(list(tick_spacings))
        event_fields = {
            "time": f"{10 + n // 100} {n % 100 // 5:02d}:00",
            "log_index": n,
        }
        event_fields["pool_address"] = hash_of(pool_name)
        if rng.random() < 0.4:
            provider = rng.choice("ab")
            lower, upper = (
                tick_spacings[pool_name] * t
                for t in sorted(rng.sample([-700, -9, 0, 8, 65], 2))
            )
            delta = rng.choice([500, 1000, -700, -4000]) * 10**15
            params = liquidity_params(provider, lower, upper, delta)
            events.append(make_event("ModifyLiquidity", n, params, **event_fields))
            position = (
                hash_of(pool_name).hex(),
                address_of(provider).hex(),
                lower,
                upper,
            )
            position_liquidity[position] = max(position_liquidity[position] + delta, 0)
            if position_liquidity[position]:
                expected_fees.setdefault(position, [0, 0])
        else:
            tick, side = (
                rng.randrange(
                    -12 * tick_spacings[pool_name], 70 * tick_spacings[pool_name]
                ),
                n % 2,
            )
            amounts = (10**6, -5) if side == 0 else (-5, 10**6)
            events.append(
                make_event("Swap", n, swap_params(*amounts, tick=tick), **event_fields)
            )
            active = [
                p
                for p in +position_liquidity
                if p[0] == hash_of(pool_name).hex() and p[2] <= tick < p[3]
            ]
            for position in active:
                expected_fees[position][side] += (
                    3000
                    * position_liquidity[position]
                    / sum(position_liquidity[p] for p in active)
                )

    pools = [pool("hooked", fee_bps=None), pool("static")]
    data_dir = write_dataset(tmp_path, pool_events=events + events[::7], pools=pools)
    actual = collect_dicts(liquidity_provider_returns(spark, data_dir))
    status_counts = Counter(row["status"] for row in actual)
    assert status_counts == Counter(
        unpriced=len(expected_fees),
        unfunded=len(position_liquidity) - len(expected_fees),
    )
    actual = [row for row in actual if row["status"] != "unfunded"]
    assert {
        tuple(row.values())[:4]: [row["liquidity"], row["fees0"], row["fees1"]]
        for row in actual
    } == {
        position: [
            str(position_liquidity[position]),
            *[pytest.approx(fee, abs=1e-6) for fee in token_fees],
        ]
        for position, token_fees in expected_fees.items()
    }
    assert {
        (row["pool_kind"], row["fee_assumed"], row["fees_usd"]) for row in actual
    } == {
        ("Hooked", True, None),
        ("Static", False, None),
    }


def test_full_range_impermanent_loss_is_20_percent_when_price_quadruples(
    spark, tmp_path
):
    token = address_of("T1")
    data_dir = write_dataset(
        tmp_path,
        pool_events=[
            make_event("Swap", 1, swap_params(tick=0), "10 10:00"),
            make_event(
                "ModifyLiquidity",
                2,
                liquidity_params("a", -887_220, 887_220, 1000),
                "10 11:00",
            ),
            make_event("Swap", 3, swap_params(-500, 1000, tick=13_864), "10 12:00"),
        ],
        pools=[pool("hooked")],
        tokens=[{"address": token, "decimals": 0}],
        token_prices=[
            {
                "price_date": utc_ts("10 00").date(),
                "token_address": token,
                "price_usd": 1,
            }
        ],
    )
    (row,) = collect_dicts(liquidity_provider_returns(spark, data_dir))
    expected = {"deposited_usd": 5000, "versus_holding_usd": -1000, "fees_usd": 3}
    expected |= {"net_gain_usd": -997, "net_return": -997 / 5000}
    assert {name: row[name] for name in expected} == pytest.approx(expected, rel=1e-3)


def test_every_position_has_status_and_payouts_do_not_exceed_pool_fees(
    spark, sample_dir
):
    data = Dataset(spark, sample_dir)
    events = FEED_SCOPE.select(data.pool_events)
    actual = collect_dicts(liquidity_provider_returns(spark, sample_dir))
    assert (
        len(actual)
        == liquidity_changes(events).select(*POSITION_KEY).distinct().count()
    )
    estimated_rows = [row for row in actual if row["status"] == "estimated"]
    assert estimated_rows and all(
        row["fees_usd"] <= row["deposited_usd"] <= 1e10 for row in estimated_rows
    )

    fee_bps_by_pool = dict(
        collect_tuples(get_known_pools(data.pools, events), "pool_address", "fee_bps")
    )
    remaining_fees = Counter()
    max_fee_bps = max(filter(None, fee_bps_by_pool.values()))
    for pool_id, *amounts in collect_tuples(
        valid_swaps(events), "pool_address", "amount0", "amount1"
    ):
        fee_bps = (
            max_fee_bps
            if fee_bps_by_pool.get(pool_id) is None
            else fee_bps_by_pool[pool_id]
        )
        for side, amount in enumerate(amounts):
            remaining_fees[pool_id.hex(), side] += (
                max(float(amount), 0) * fee_bps / 10_000 * (1 + 1e-6)
            )
    for row in actual:
        for side in (0, 1):
            remaining_fees[row["pool_address"], side] -= row[f"fees{side}"] or 0
    assert min(remaining_fees.values()) >= 0


def test_reported_fees_match_brute_force_swap_position_join(spark, sample_dir):
    reference_sql = f"""
        SELECT lower(hex(c.pool_address)), lower(hex(provider)), tick_lower, tick_upper,
               sum(liquidity_delta::DOUBLE * greatest(amount0, 0)::DOUBLE * coalesce(fee_ppm, 0) / 1e6
                   / greatest(seen, active_liquidity::HUGEINT))
        FROM ({equivalent_sql("position_changes")}) c JOIN ({equivalent_sql("seen_liquidity")}) s
          ON c.pool_address = s.pool_address AND tick_lower <= s.tick AND s.tick < tick_upper
         AND (c.block_number, c.log_index, c.tx_hash) <= (s.block_number, s.log_index, s.tx_hash)
        WHERE funded AND seen > 0 GROUP BY ALL"""
    expected = {
        row[:4]: row[4]
        for row in zip(*run_sql(reference_sql, sample_dir).to_pydict().values())
    }
    actual = collect_dicts(position_returns(spark, sample_dir))
    fees = {
        tuple(row.values())[:4]: row["fees0"]
        for row in actual
        if row["status"] != "unfunded"
    }
    assert fees == pytest.approx(
        dict.fromkeys(fees, 0) | expected, rel=1e-6, abs=1e-12 * max(fees.values())
    )
    status_counts = Counter(row["status"] for row in actual)
    assert (
        status_counts["estimated"] > len(actual) / 2
        and not status_counts["implausible_size"]
    )
