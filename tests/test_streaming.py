"""Streaming results must not depend on arrival order, batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swapmill import schemas
from swapmill.plans.maintenance import cluster_table
from swapmill.plans.setup import register_existing_tables
from swapmill.queries import streams
from swapmill.queries.sql import equivalent_sql
from swapmill.streaming import swaps
from swapmill.streaming.runner import TriggerConfig, read_stream, run_stream
from tests.compare import assert_matches_sql
from tests.faults import failing_write
from tests.rows import (
    INPUT_TABLES,
    address_of,
    make_arrow_table,
    utc_ts,
    make_df,
    pool,
    swap,
    collect_tuples,
)

# Query name -> (streaming source tables, last table written by each micro-batch).
STREAMS = {
    "stream_index_swaps": (["pool_events"], "raw_swaps"),
    "stream_route_pool_events": (["pool_events"], "swap_events"),
    "stream_pool_state": (["pool_events"], "pool_state_ledger"),
    "stream_liquidity_positions": (["pool_events"], "liquidity_positions_ledger"),
    "stream_refresh_facts": (["raw_swaps"], "swap_facts"),
    "stream_hourly_pool_volume": (["raw_swaps"], "hourly_volume"),
    "stream_pool_silences": (["raw_swaps"], "pool_silences"),
    "stream_signer_sessions": (["raw_swaps"], "signer_sessions"),
    "stream_match_gas": (["receipts", "txs"], "gas_answers"),
    "stream_label_upserts": (["account_code"], "code_answers"),
}


def write_landing_file(landing_dir, table):
    """Write an Arrow table as a new Parquet file in the landing directory."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet")


def delete_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    (commits_dir,) = Path(store.location).glob("streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_shuffled_batches_and_failures(
    spark, store, name, awkward_dir, tmp_path, monkeypatch
):
    streamed_tables, last_output_table = STREAMS[name]
    landing_root = tmp_path / "landing"
    pending_batches = {}
    for spec in INPUT_TABLES:
        table = pq.read_table(f"{awkward_dir}/{spec.name}.parquet")
        if spec.name in streamed_tables:
            indices = random.Random(spec.name).sample(range(len(table)), len(table))
            pending_batches[landing_root / f"{spec.name}.parquet"] = [
                table.take(indices[n::3]) for n in range(3)
            ]
        else:
            write_landing_file(landing_root / f"{spec.name}.parquet", table)

    def write_next_batch_and_run():
        for landing_dir, batches in pending_batches.items():
            write_landing_file(landing_dir, batches.pop())
        return getattr(streams, name)(spark, str(landing_root))

    monkeypatch.setattr(
        streams, "scratch_store", lambda *args: register_existing_tables(store, *args)
    )
    write_next_batch_and_run()
    delete_last_commit(store)
    getattr(streams, name)(spark, str(landing_root))
    with failing_write(last_output_table):
        write_next_batch_and_run()
    result_df = write_next_batch_and_run()
    sql = equivalent_sql(name)
    if name == "stream_refresh_facts":
        # hop_index does depend on arrival order, so it is tested separately.
        result_df = result_df.drop("hop_index")
        sql = f"SELECT * EXCLUDE (hop_index) FROM ({sql})"
    assert_matches_sql(result_df, sql, awkward_dir)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes swaps as one landing file and returns the landing directory."""

    def write_swaps(*rows):
        write_landing_file(
            tmp_path / "swaps", make_arrow_table(schemas.RAW_SWAPS, rows)
        )
        return str(tmp_path / "swaps")

    return write_swaps


@pytest.mark.parametrize(
    ("same_day_legs", "late_leg_time"), [(False, "11 12:00"), (True, "10 12:00")]
)
def test_hop_index_counts_legs_from_earlier_batches(
    spark, store, arrive, same_day_legs, late_leg_time
):
    pools_df = make_df(spark, schemas.POOLS, [pool("hooked")])
    late_swaps = [swap("A", log_index, late_leg_time) for log_index in (1, 9, 9)]
    for batch in ([swap("A", 5)], [swap("A", 5), *late_swaps]):
        swaps.refresh_facts(
            store, arrive(*batch), pools_df, same_day_legs=same_day_legs
        )
    assert collect_tuples(store.facts.read(), "log_index", "hop_index") == [
        (1, 1),
        (5, 1),
        (9, 3),
    ]


def test_late_swap_merges_two_sessions_across_midnight(store, arrive):
    def update_sessions(*times):
        table = swaps.track_sessions(
            store, arrive(*[swap(time, time=time) for time in times])
        )
        return collect_tuples(table.read(), "session_start", "session_end", "swaps")

    assert len(update_sessions("05 12:00", "09 23:40", "10 00:40")) == 3
    unaffected_files = (
        store.table(swaps.SIGNER_SESSIONS).read(["2024-01-05"]).inputFiles()
    )
    assert update_sessions("10 00:10")[1:] == [
        (utc_ts("09 23:40"), utc_ts("10 00:40"), 3)
    ]
    assert set(
        store.table(swaps.SIGNER_SESSIONS).read(["2024-01-05"]).inputFiles()
    ) > set(unaffected_files)


def test_inactivity_alerts_are_retracted_by_late_swaps_and_raised_when_idle(
    store, arrive
):
    def update_alerts(path, now):
        return collect_tuples(
            swaps.track_pool_inactivity(store, path, utc_ts(now)).read(),
            "resumed_at",
            "silent_hours",
        )

    path = arrive(swap("a", time="10 00:00"), swap("b", time="12 00:00"))
    assert update_alerts(path, now="12 01:00") == [(utc_ts("12 00:00"), 48)]
    assert update_alerts(arrive(swap("c", time="11 00:00")), now="13 00:00") == []
    assert update_alerts(path, now="13 00:30") == [(None, 24.5)]


def test_streaming_from_table_does_not_reprocess_rewritten_rows(spark, store):
    for tx in "ab":
        store.raw_swaps.append(make_df(spark, schemas.RAW_SWAPS, [swap(tx)]))
        cluster_table(store.raw_swaps)
        sessions_table = swaps.track_sessions(store, store.raw_swaps)
    assert collect_tuples(sessions_table.read(), "swaps") == [(2,)]


def test_running_stream_picks_up_new_files(spark, store, arrive):
    batch_sizes = []
    trigger = TriggerConfig(interval="100 milliseconds", max_files=1)

    def process_batch(batch_df, _):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise OSError("stopped by the test")
        arrive(swap("b"), swap("c"))

    stream = read_stream(spark, arrive(swap("a")), schemas.RAW_SWAPS, trigger)
    with pytest.raises(Exception, match="stopped by the test"):
        run_stream(store, "continuous", stream, process_batch, trigger)
    assert batch_sizes == [1, 2]


def test_late_swap_rewrites_only_affected_signer_session(spark, store, arrive):
    initial_swaps = [
        swap(n, time=f"{10 + n % 15} 12:00", origin=address_of(n % 40))
        for n in range(300)
    ]
    files_before = set(
        swaps.track_sessions(store, arrive(*initial_swaps)).read().inputFiles()
    )
    sessions_df = swaps.track_sessions(
        store, arrive(swap("late", time="10 12:10", origin=address_of(0)))
    ).read()
    assert (
        spark.read.parquet(*set(sessions_df.inputFiles()) - files_before).count() == 1
    )
    assert collect_tuples(sessions_df, "count(*)", "sum(swaps)") == [(120, 301)]


@pytest.mark.parametrize("stored", [False, True])
def test_running_stream_raises_inactivity_alert_without_new_data(
    spark, store, arrive, monkeypatch, stored
):
    source = arrive(swap("a", time="10 00:00"))
    store.raw_swaps.create(adopt=source)
    original_silences = swaps.silences
    clock = iter(["10 01:00", "11 01:00"])
    alert_counts = []

    def silences_with_fake_clock(activity_df, _):
        if activity_df.isEmpty():
            return original_silences(activity_df, None)
        alert_counts.append(store.table(swaps.POOL_SILENCES).read().count())
        return original_silences(activity_df, utc_ts(next(clock)))

    monkeypatch.setattr(swaps, "silences", silences_with_fake_clock)
    with pytest.raises(StopIteration):
        swaps.track_pool_inactivity(
            store,
            store.raw_swaps if stored else source,
            pace=TriggerConfig("200 milliseconds"),
        )
    assert alert_counts == [0, 0, 1]


def test_running_stream_picks_up_new_prices(spark, store, arrive, tmp_path):
    tokens_df = make_df(
        spark, schemas.TOKENS, [{"address": address_of("T0"), "decimals": 0}]
    )
    remaining_days = [10, 11]

    def load_prices():
        if not remaining_days:
            raise OSError("stopped by the test")
        day = remaining_days.pop(0)
        price_row = {
            "price_date": utc_ts(f"{day} 00").date(),
            "token_address": address_of("T0"),
            "price_usd": day,
        }
        write_landing_file(
            tmp_path / "prices", make_arrow_table(schemas.TOKEN_PRICES, [price_row])
        )
        arrive(swap(day, time=f"{day + 1} 12:00"))
        return spark.read.parquet(str(tmp_path / "prices"))

    with pytest.raises(Exception, match="stopped by the test"):
        swaps.track_hourly_volume(
            store,
            arrive(swap("a")),
            tokens_df,
            load_prices,
            TriggerConfig("100 milliseconds"),
        )
    assert collect_tuples(store.table(swaps.HOURLY_VOLUME).read(), "volume_usd") == [
        (1000,),
        (1100,),
    ]
