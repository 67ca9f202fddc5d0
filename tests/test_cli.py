"""End-to-end tests for the command-line interface."""

import pytest

from swapmill import schemas
from swapmill.cli import main
from swapmill.store import Store
from swapmill.streaming import feed, lookups, swaps
from tests.rows import (
    address_of,
    make_event,
    hash_of,
    pool,
    swap_params,
    collect_tuples,
    write_dataset,
)

RUN_TIME_ARG = "--run-time=2024-01-31T02:00"
SCOPE_ARGS = ("--chain=130", f"--contract=0x{'a1' * 20}", "--start-block=1000000")


@pytest.fixture(scope="module")
def places(spark, tmp_path_factory):
    """Return the --store and --data arguments for an initialized, indexed and refreshed store."""
    root = tmp_path_factory.mktemp("cli")
    events = [
        make_event("Swap", "A", swap_params(), "30 12:00", log_index=n) for n in (1, 2)
    ]
    data_dir = write_dataset(root / "data", pool_events=events, pools=[pool("hooked")])
    path_args = (f"--store={root / 'store'}", f"--data={data_dir}")
    for command in (["init"], ["index", *SCOPE_ARGS], ["refresh"]):
        assert main([*command, *path_args, RUN_TIME_ARG]) == 0
    return path_args


def test_validate_sets_exit_code(places):
    assert main(["validate", *places, RUN_TIME_ARG]) == 0
    assert main(["validate", *places, "--run-time=2024-02-05"]) == 1


def test_report_commands_print_stored_rows(places, capsys):
    store_arg, data_arg = places
    tx_hash = hash_of("A").hex()
    pool_id = hash_of("hooked").hex()
    for command, expected_text, expected_count in [
        (["pool", data_arg, f"--pool=0x{pool_id}"], address_of("T1").hex(), 1),
        (["swaps", f"--pool={pool_id}", "--limit=1"], tx_hash, 1),
        (["facts"], tx_hash, 2),
        (["hops", f"--tx=0x{tx_hash.upper()}"], tx_hash, 2),
        (["volume", data_arg, "--since=2024-01-30"], "2024-01-30", 1),
        (["traders"], address_of("trader").hex(), 1),
        (["gas"], "Other", 2),
        (["explain", data_arg], "largest_tx", 1),
        (["work-list", data_arg], f"0x{tx_hash}", 2),
        (
            ["sql", "SELECT tx_hash, explode(sequence(1, 600)) FROM swap_facts"],
            tx_hash,
            1200,
        ),
    ]:
        assert main([*command, store_arg]) == 0
        assert capsys.readouterr().out.count(expected_text) == expected_count, command


def test_streaming_commands_populate_tables(spark, places):
    store_arg, data_arg = places
    for command, spec, expected_count in [
        (["follow-facts", data_arg], schemas.SWAP_FACTS, 2),
        (["follow-volume", data_arg], swaps.HOURLY_VOLUME, 1),
        (["follow-silences"], swaps.POOL_SILENCES, 1),
        (["follow-sessions"], swaps.SIGNER_SESSIONS, 1),
        (
            ["follow-events", data_arg, *SCOPE_ARGS, "--max-files=1"],
            feed.EVENT_TABLES["Swap"],
            2,
        ),
        (["follow-pools", data_arg, *SCOPE_ARGS], feed.POOL_STATE, 1),
        (["follow-liquidity", data_arg, *SCOPE_ARGS], feed.LIQUIDITY_POSITIONS, 0),
        (["follow-gas", data_arg], lookups.LIVE_GAS, 0),
        (["follow-labels", data_arg], lookups.CODE_CANDIDATES, 1),
    ]:
        assert main([*command, store_arg]) == 0
        assert (
            Store(spark, store_arg.partition("=")[2]).table(spec).read().count()
            == expected_count
        ), command


def test_maintenance_commands_succeed_on_valid_store(places, tmp_path):
    store_arg, data_arg = places
    (tmp_path / "labels.csv").write_text(f"{address_of('new').hex()},New,Desk,TRUE")
    for command in [
        ["mark-contracts", data_arg, "--cap=100"],
        ["backfill-gas", data_arg],
        ["import-labels", f"--file={tmp_path / 'labels.csv'}"],
        ["heal", data_arg, *SCOPE_ARGS],
        ["rollback", data_arg],
        ["backfill-pools", data_arg, *SCOPE_ARGS],
        ["repair", data_arg],
        ["cluster"],
        ["restore", f"--exports={store_arg.partition('=')[2]}/exports", RUN_TIME_ARG],
        ["rebuild", data_arg, *SCOPE_ARGS, RUN_TIME_ARG],
    ]:
        assert main([*command, store_arg]) == 0, command


def test_export_and_query_commands_write_to_given_paths(spark, sample_dir, tmp_path):
    responses_arg = f"--responses={sample_dir}/swaps_json.parquet"
    assert main(["export", responses_arg, f"--exports={tmp_path}", RUN_TIME_ARG]) == 0
    assert list(tmp_path.glob("swap_facts_20240131/*.csv"))
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "check_freshness",
                f"--data={sample_dir}",
                f"--output={output_path}",
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path), "status") == [("ok",)]
