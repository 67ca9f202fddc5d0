"""Tests for swap upserts, reorg rollbacks and backfills, and their effect on downstream streams."""

from datetime import date

import pytest

from swapmill import schemas
from swapmill.operators.enrich import build_facts
from swapmill.plans import corrections, lookups
from swapmill.plans.intake import REJECTED_SWAPS
from swapmill.plans.refresh import insert_new_facts
from swapmill.plans.setup import register_existing_tables
from swapmill.queries.common import FEED_SCOPE, LOOKUP_TABLES, RUN_TIME
from swapmill.session import run_in_parallel
from swapmill.sources.tables import Dataset
from swapmill.store import Store
from swapmill.streaming import swaps
from swapmill.streaming.feed import index_swaps
from tests.compare import assert_same_table
from tests.faults import failing_write
from tests.rows import (
    add,
    address_of,
    utc_ts,
    make_event,
    make_df,
    hash_of,
    pool,
    swap,
    swap_params,
    collect_tuples,
)

LATER_RUN_TIME = utc_ts("31 03:00")


@pytest.fixture
def pools(spark):
    return make_df(spark, schemas.POOLS, [pool("hooked"), pool("static")])


def get_table_versions(store):
    return store.raw_swaps.version(), store.facts.version()


def test_upsert_corrects_swaps_and_facts_and_reports_unknown_pairs(spark, store, pools):
    add(store.raw_swaps, swap("A", 5, "09 12:00", amount0=10), swap("A", 9, "09 12:00"))
    add(
        store.prices,
        {
            "price_date": date(2024, 1, 9),
            "token_address": address_of("T0"),
            "price_usd": 7,
        },
    )
    insert_new_facts(store, pools, RUN_TIME)
    store.prices.replace(make_df(spark, schemas.TOKEN_PRICES, []))
    events = [
        make_event("Swap", "A", swap_params(), "10 12:00", log_index=n) for n in (1, 5)
    ]
    events += [
        make_event(
            "Swap", "B", swap_params(), log_index=7, pool_address=hash_of("unlisted")
        )
    ]
    feed_df = FEED_SCOPE.select(make_df(spark, schemas.POOL_EVENTS, events))

    def run_upsert():
        return collect_tuples(
            corrections.upsert_raw_swaps(store, feed_df, pools, LATER_RUN_TIME),
            "log_index",
            "outcome",
        )

    with failing_write("raw_swaps"):
        run_upsert()
    assert run_upsert() == [(1, "added"), (5, "corrected"), (7, "unknown_pair")]
    assert collect_tuples(store.raw_swaps.read(), "log_index", "day(block_time)") == [
        (1, 10),
        (5, 10),
        (9, 9),
    ]
    assert collect_tuples(
        store.facts.read(), "hop_index", "day(block_time)", "amount0", "price0_usd"
    ) == [
        (1, 10, 100, 0),
        (2, 10, 100, 0),
        (3, 9, 100, 7),
    ]
    versions_before = get_table_versions(store)
    assert (
        run_upsert() == [(7, "unknown_pair")]
        and get_table_versions(store) == versions_before
    )


def test_rollback_recovers_from_failed_writes_and_preserves_other_transactions(
    spark, store, pools
):
    reorged_swaps = [
        swap("moved", 1, "09 23:59", block_number=5),
        swap("gone", 2, "09 23:59", block_number=5),
    ]
    add(
        store.raw_swaps,
        *reorged_swaps,
        swap("gone", 3, block_number=8),
        swap("other", 4, "03 12:00"),
    )
    insert_new_facts(store, pools, RUN_TIME)
    unaffected_files = store.facts.read(["2024-01-03"]).inputFiles()
    logs = [
        reorged_swaps[0] | {"block_hash": b"old", "removed": removed}
        for removed in (False, True)
    ]
    logs += [
        swap("moved", 1, "10 00:01", block_number=6, block_hash=b"new", removed=False)
    ]
    reorg_logs_df = make_df(
        spark,
        schemas.REORG_LOGS,
        [log | {"delivery_id": n} for n, log in enumerate(logs)],
    )

    for table_name in ("swap_facts", "raw_swaps"):
        with failing_write(table_name):
            corrections.rollback_reorged_blocks(
                store, reorg_logs_df, pools, LATER_RUN_TIME
            )
    corrections.rollback_reorged_blocks(store, reorg_logs_df, pools, LATER_RUN_TIME)
    assert collect_tuples(store.raw_swaps.read(), "log_index", "day(block_time)") == [
        (1, 10),
        (3, 10),
        (4, 3),
    ]
    facts = collect_tuples(
        store.facts.read(), "log_index", "hop_index", "hour(created_at)"
    )
    assert facts == [(1, 1, 3), (3, 1, 2), (4, 1, 2)]
    assert store.facts.read(["2024-01-03"]).inputFiles() == unaffected_files
    versions_before = get_table_versions(store)
    corrections.rollback_reorged_blocks(store, reorg_logs_df, pools, LATER_RUN_TIME)
    assert get_table_versions(store) == versions_before


def test_indexing_resumes_for_all_target_pools_after_backfill(
    spark, store, pools, tmp_path
):
    landing_path = str(tmp_path / "feed")
    initial_pools_df = make_df(spark, schemas.POOLS, [pool("hooked")])

    def append_events(*swap_specs):
        events = [
            make_event("Swap", "A", args, log_index=n, pool_address=hash_of(name))
            for n, name, args in swap_specs
        ]
        make_df(spark, schemas.POOL_EVENTS, events).write.mode("append").parquet(
            landing_path
        )

    def run_backfill():
        corrections.backfill_pools(
            store,
            FEED_SCOPE.select(spark.read.parquet(landing_path)),
            pools,
            LATER_RUN_TIME,
        )

    append_events(
        (1, "static", swap_params()), (2, "hooked", swap_params()), (3, "static", "{")
    )
    index_swaps(store, landing_path, FEED_SCOPE, initial_pools_df)
    insert_new_facts(store, initial_pools_df, RUN_TIME)
    with failing_write("swap_facts"):
        run_backfill()
    run_backfill()
    versions_before = get_table_versions(store)
    run_backfill()
    assert get_table_versions(store) == versions_before
    assert collect_tuples(
        store.facts.read(), "log_index", "hop_index", "hour(created_at)"
    ) == [(1, 1, 3), (2, 2, 2)]
    assert collect_tuples(store.table(REJECTED_SWAPS).read(), "log_index") == [(3,)]

    append_events((1, "static", swap_params()), (4, "static", swap_params()))
    index_swaps(store, landing_path, FEED_SCOPE, pools)
    assert collect_tuples(store.raw_swaps.read(), "log_index") == [(1,), (2,), (4,)]


def test_streams_match_full_recompute_after_upsert_and_rollback(
    spark, store, sample_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)

    def run_streams(store, source):
        return run_in_parallel(
            spark,
            lambda: swaps.track_hourly_volume(
                store, source, dataset.tokens, dataset.prices
            ),
            lambda: swaps.track_pool_inactivity(store, source, RUN_TIME),
            lambda: swaps.track_sessions(store, source),
            lambda: swaps.refresh_facts(store, source, dataset.pools),
        )

    register_existing_tables(store, dataset, schemas.RAW_SWAPS, *LOOKUP_TABLES)
    index_swaps(store, dataset.path(schemas.POOL_EVENTS), FEED_SCOPE, dataset.pools)
    run_streams(store, store.raw_swaps)
    corrections.upsert_raw_swaps(
        store, FEED_SCOPE.select(dataset.pool_events), dataset.pools, RUN_TIME
    )
    corrections.rollback_reorged_blocks(
        store, dataset.reorg_logs, dataset.pools, RUN_TIME
    )
    *incremental_tables, facts_table = run_streams(store, store.raw_swaps)

    store.raw_swaps.read().write.parquet(str(tmp_path / "final"))
    recomputed_tables = run_streams(
        Store(spark, str(tmp_path / "afresh")), str(tmp_path / "final")
    )
    for actual, expected in zip(incremental_tables, recomputed_tables):
        assert_same_table(actual.read().toArrow(), expected.read().toArrow())
    rebuilt_df = build_facts(
        store.raw_swaps.read(),
        dataset.pools,
        dataset.gas,
        dataset.prices,
        dataset.labels,
    )
    assert_same_table(
        facts_table.read().drop("created_at").toArrow(), rebuilt_df.toArrow()
    )


@pytest.mark.parametrize("look_up", [lookups.pool_history, lookups.transaction_legs])
def test_lookups_normalize_hex_ids_and_reject_invalid_ids(store, look_up):
    add(store.raw_swaps, swap("hooked"))
    hex_id = hash_of("hooked").hex()
    assert [
        look_up(store, text).count()
        for text in (hex_id, f"\\x{hex_id.upper()}", "0xab")
    ] == [1, 1, 0]
    for text in ("", "0xabc", "pool"):
        with pytest.raises(ValueError, match="not an id"):
            look_up(store, text)
