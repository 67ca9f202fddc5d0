"""Test store setup, the nightly refresh and fact table maintenance against hand-computed results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from swapmill import schemas
from swapmill.operators.enrich import build_facts
from swapmill.plans import intake, maintenance, refresh
from swapmill.plans.rebuild import rebuild_from_feed
from swapmill.plans.setup import register_existing_tables, init_store
from swapmill.queries.common import FEED_SCOPE, RUN_DATE, RUN_TIME
from swapmill.queries.jobs import refresh_price_history
from swapmill.sources.label_file import read_label_lines
from swapmill.sources.tables import Dataset
from swapmill.store import DuplicateKeyError
from swapmill.store.exports import InvalidExportError, get_export_path, read_export
from tests.faults import failing_write
from tests.rows import (
    add,
    address_of,
    utc_ts,
    make_event,
    make_df,
    hash_of,
    make_label,
    pool,
    collect_dicts,
    swap,
    swap_params,
    collect_tuples,
    write_dataset,
)

POOLS = [pool("hooked"), pool("static"), pool("other", is_target=False)]


@pytest.fixture
def pools(spark):
    return make_df(spark, schemas.POOLS, POOLS)


def price(day, token, usd):
    return {
        "price_date": date(2024, 1, day),
        "token_address": address_of(token),
        "price_usd": usd,
    }


def gas(tx, gas_used):
    return {"tx_hash": hash_of(tx), "gas_used": gas_used}


def make_lookup_response(tx, time="20 00:00", **body):
    return {
        "tx_hash": hash_of(tx),
        "body": json.dumps(body),
        "fetched_at": utc_ts(time),
    }


def make_account_code(name, size, time="20 00:00"):
    bytecode = None if size is None else b"\x60" * size
    return {"address": address_of(name), "code": bytecode, "fetched_at": utc_ts(time)}


def get_table_versions(store):
    return [
        t.version()
        for t in (store.raw_swaps, store.gas, store.labels, store.prices, store.facts)
    ]


def test_facts_are_enriched_with_prices_labels_hops_and_gas(store, pools):
    u1, u2 = address_of("u1"), address_of("u2")
    add(
        store.raw_swaps,
        swap("A", 3, "02 23:59:59", sender=u1),
        swap("A", 5, "02 23:59:59", sender=u1, pool_address=hash_of("other")),
        swap("A", 10, "02 23:59:59", sender=u1, pool_address=hash_of("static")),
        swap("B", 0, "03 00:00:00", sender=u2, pool_address=hash_of("static")),
        swap("C", 7, "04 12:00:00"),
    )
    add(store.prices, price(2, "T0", 100), price(2, "T1", 5), price(3, "T0", 110))
    add(store.gas, gas("A", 210_000), gas("B", 90_000))
    add(
        store.labels, make_label("u1", "Aggregator", True), make_label("u2", None, None)
    )
    assert [refresh.insert_new_facts(store, pools, RUN_TIME) for _ in range(2)] == [
        4,
        0,
    ]
    columns = ["log_index", "price0_usd", "price1_usd", *schemas.FACT_COLUMNS[-4:]]
    assert collect_tuples(store.facts.read(), *columns) == [
        (0, 110, 0, False, "Other", 1, 90_000),
        (3, 100, 5, True, "Aggregator", 1, 210_000),
        (7, 0, 0, False, "Other", 1, None),
        (10, 100, 5, True, "Aggregator", 2, 210_000),
    ]


def test_late_arriving_legs_and_gas_leave_facts_stale_until_repaired(store, pools):
    def read_facts():
        return collect_tuples(
            store.facts.read(), "log_index", "hop_index", "gas_used", "day(created_at)"
        )

    add(store.raw_swaps, swap("A", 3))
    refresh.insert_new_facts(store, pools, utc_ts("11 02:00"))
    add(store.raw_swaps, swap("A", 1), swap("A", 12))
    add(store.gas, gas("A", 5))
    refresh.insert_new_facts(store, pools, utc_ts("12 02:00"))
    stale_facts = [(1, 1, 5, 12), (3, 1, None, 11), (12, 3, 5, 12)]
    assert read_facts() == stale_facts

    with failing_write("swap_facts"):
        maintenance.repair_stale_facts(store, pools)
    assert read_facts() == stale_facts
    assert collect_tuples(maintenance.repair_stale_facts(store, pools)) == [
        (hash_of("A"), 3, 1, 2, None, 5)
    ]
    assert read_facts() == [(1, 1, 5, 12), (3, 2, 5, 11), (12, 3, 5, 12)]
    assert maintenance.repair_stale_facts(store, pools).isEmpty()


def test_repair_raises_when_legs_are_missing_from_facts(store, pools):
    add(store.raw_swaps, swap("A", 3))
    refresh.insert_new_facts(store, pools, RUN_TIME)
    add(store.raw_swaps, swap("A", 1))
    with pytest.raises(maintenance.HopSequenceError):
        maintenance.repair_stale_facts(store, pools)


def test_duplicate_label_address_raises_instead_of_duplicating_facts(
    spark, store, pools
):
    swaps_df = make_df(spark, schemas.RAW_SWAPS, [swap("A")])
    labels_df = make_df(
        spark, schemas.ADDRESS_LABELS, [make_label("trader", "EOA", False)] * 2
    )
    with pytest.raises(DuplicateKeyError):
        store.facts.replace(
            build_facts(
                swaps_df, pools, store.gas.read(), store.prices.read(), labels_df
            )
        )


def test_contract_classifications_are_upserted_into_labels(spark, store):
    # Maps each sender to (existing flow source and is_contract flag or None, code size, expected result).
    cases = {
        "new contract": (None, 3, ("Contract", True, 31, 31)),
        "new account": (None, 2, ("EOA", False, 31, 31)),
        "curated contract": (("Desk", False), 32, ("Contract", True, 1, 31)),
        "curated account": (("Other", False), 0, ("Other", False, 1, 31)),
        "blank account": ((None, False), 0, ("EOA", False, 1, 31)),
        "router": (("Aggregator", True), 0, ("Aggregator", True, 1, 1)),
        "left open": (("Desk", None), 32, ("Desk", None, 1, 1)),
        "failed lookup": (("Desk", False), None, ("Desk", False, 1, 1)),
    }
    add(store.raw_swaps, *[swap(name, sender=address_of(name)) for name in cases])
    add(
        store.labels,
        *[make_label(name, *case[0]) for name, case in cases.items() if case[0]],
    )
    lookups = [make_account_code(name, case[1]) for name, case in cases.items()] + [
        make_account_code("never swapped", 9)
    ]
    for _ in range(2):
        refresh.mark_contracts(
            store, make_df(spark, schemas.ACCOUNT_CODE, lookups), RUN_TIME
        )
        columns = [
            "address",
            "flow_source",
            "is_contract",
            "day(created_at)",
            "day(updated_at)",
        ]
        expected = sorted((address_of(name), *case[2]) for name, case in cases.items())
        assert collect_tuples(store.labels.read(), *columns) == expected


def test_gas_backfill_requires_both_lookups_and_uses_earliest_valid_response(
    spark, store
):
    add(store.raw_swaps, *map(swap, ["known", "retried", "no price", "no transaction"]))
    add(store.gas, gas("known", 1))
    receipts = [
        make_lookup_response(tx, gasUsed=50)
        for tx in ("known", "no price", "no transaction", "no swap")
    ]
    receipts += [
        make_lookup_response("retried", "19 00", error={}),
        make_lookup_response("retried", "20 00", gasUsed=70),
    ]
    receipts += [make_lookup_response("retried", "21 00", gasUsed=60)]
    txs = [
        make_lookup_response(tx, gasPrice=9) for tx in ("known", "retried", "no swap")
    ] + [make_lookup_response("no price")]
    lookup_dfs = make_df(spark, schemas.RECEIPTS, receipts), make_df(
        spark, schemas.TXS, txs
    )
    assert [refresh.backfill_gas(store, *lookup_dfs, RUN_TIME) for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_tuples(store.gas.read(), "gas_used", "gas_price") == [
        (1, None),
        (50, None),
        (70, 9),
    ]


@pytest.mark.parametrize("hours_apart", [0, 1])
def test_runs_with_limit_skip_unresolved_ids_and_known_accounts(
    spark, store, hours_apart
):
    names = list("abcdef")
    add(store.raw_swaps, *[swap(name, sender=address_of(name)) for name in names])
    txs = sorted(names, key=hash_of)[2:]
    senders = sorted(names, key=address_of)[2:]
    responses_df = make_df(
        spark, schemas.RECEIPTS, [make_lookup_response(name, gasUsed=1) for name in txs]
    )
    account_code_df = make_df(
        spark, schemas.ACCOUNT_CODE, [make_account_code(name, 0) for name in senders]
    )
    for run in (1, 2):
        run_time = RUN_TIME + timedelta(hours=run * hours_apart)
        refresh.backfill_gas(store, responses_df, responses_df, run_time, limit=2)
        refresh.mark_contracts(store, account_code_df, run_time, limit=2)
        assert collect_tuples(store.gas.read(), "tx_hash") == [
            (hash_of(name),) for name in txs[: 2 * run]
        ]
        assert collect_tuples(store.labels.read(), "address") == [
            (address_of(name),) for name in senders[: 2 * run]
        ]


def test_init_store_is_idempotent(spark, store):
    init_store(
        store, RUN_TIME, make_df(spark, schemas.TOKEN_PRICES, [price(2, "T0", 1)])
    )
    initial_versions = get_table_versions(store)
    init_store(
        store, RUN_TIME + timedelta(days=1), make_df(spark, schemas.TOKEN_PRICES, [])
    )
    assert all(initial_versions) and get_table_versions(store) == initial_versions
    assert (store.labels.read().count(), store.prices.read().count()) == (3, 1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_placeholder_prices_are_near_base_price_and_deterministic(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    token_rows = collect_tuples(
        Dataset(spark, data_dir).tokens, "lower(hex(address))", "base_price_usd"
    )
    base_prices = {token: usd for token, usd in token_rows if usd is not None}
    price_history = collect_dicts(refresh_price_history(spark, data_dir))
    days = [RUN_DATE - timedelta(days=n) for n in range(30)]
    assert [
        (row["price_date"], row["token_address"], row["created_at"])
        for row in price_history
    ] == [(day, token, RUN_TIME) for day in days for token in sorted(base_prices)]
    for token, usd in base_prices.items():
        prices = {
            row["price_usd"] for row in price_history if row["token_address"] == token
        }
        assert max(abs(price - usd) for price in prices) <= usd / 20 + Decimal("1e-8")
        assert len(prices) > 1 or usd < Decimal("1e-6")
    assert collect_dicts(refresh_price_history(spark, data_dir)) == price_history


def test_refresh_runs_without_lookups_or_price_feed(spark, store, tmp_path):
    tokens = [{"address": address_of("T0"), "base_price_usd": 100}]
    for spec, rows in ((schemas.POOLS, POOLS), (schemas.TOKENS, tokens)):
        make_df(spark, spec, rows).write.parquet(str(tmp_path / f"{spec.name}.parquet"))
    add(store.raw_swaps, swap("A"))
    assert refresh.daily_refresh(store, Dataset(spark, tmp_path), RUN_TIME).rows == 1
    assert collect_tuples(
        store.facts.read(), "price0_usd BETWEEN 95 AND 105", "gas_used"
    ) == [(True, None)]
    assert store.labels.version() == store.gas.version() == 0


def test_rebuild_recovers_from_write_failure_at_each_stage(spark, store, tmp_path):
    events = [
        make_event("Swap", "A", swap_params(), "30 12:00", log_index=n)
        for n in (4, 2, 2)
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        pool_events=[*events, make_event("Swap", "broken", "{")],
        pools=POOLS[:1],
        token_prices=[price(30, "T0", 2), price(30, "T1", 3)],
        account_code=[make_account_code("trader", 9)],
        receipts=[make_lookup_response("A", gasUsed=7)],
        txs=[make_lookup_response("A")],
    )
    data = Dataset(spark, data_dir)
    for table in ("address_labels", "raw_swaps", "tx_gas", "swap_facts"):
        with failing_write(table):
            rebuild_from_feed(store, data, FEED_SCOPE, RUN_TIME)
        with pytest.raises(InvalidExportError):
            get_export_path(spark, store.export_folder, RUN_DATE)
    for _ in range(2):
        report_df = rebuild_from_feed(store, data, FEED_SCOPE, RUN_TIME)
        assert collect_tuples(report_df, "status") == [("ok",)] * 7
        exported_df = read_export(
            spark, get_export_path(spark, store.export_folder, RUN_DATE)
        )
        assert collect_tuples(
            exported_df, "log_index", "hop_index", "flow_source", "gas_used"
        ) == [
            ("2", "1", "Contract", "7"),
            ("4", "2", "Contract", "7"),
        ]
    assert collect_tuples(
        store.table(intake.REJECTED_SWAPS).read(), "reason", "params"
    ) == [("params", "{")]


def test_every_swap_event_is_either_stored_or_quarantined(spark, store, awkward_dir):
    data = Dataset(spark, awkward_dir)
    events = FEED_SCOPE.select(data.pool_events)
    intake.load_swap_events(store, events, data.pools)
    output_tables = [store.raw_swaps, store.table(intake.REJECTED_SWAPS)]
    keys = [
        key
        for table in output_tables
        for key in collect_tuples(table.read(), *schemas.LOG_KEY)
    ]
    assert sorted(keys) == sorted(
        set(collect_tuples(events.where("event_name = 'Swap'"), *schemas.LOG_KEY))
    )


def test_label_import_quarantines_invalid_lines(spark, store, tmp_path, set_conf):
    known, new = (address_of(name).hex() for name in ("known", "new"))
    lines = [
        "address,label,flow_source,is_contract",
        f"0x{known},Renamed,Desk,TRUE",
        f'0x{new.upper()},"Vault, the ""first""",,',
        f"{new},Second,Desk,FALSE",
        "0x12,Short,Desk,TRUE",
    ]
    (tmp_path / "labels.csv").write_text("\r\n".join(lines))
    set_conf("spark.sql.files.maxPartitionBytes", 64)
    add(store.labels, make_label("known", None, False))
    lines_df = read_label_lines(spark, str(tmp_path / "labels.csv"))
    assert [line for _, line in collect_tuples(lines_df)] == lines
    assert [intake.import_labels(store, lines_df, RUN_TIME) for _ in range(2)] == [1, 0]
    assert collect_tuples(
        store.labels.read(), "label", "flow_source", "is_contract"
    ) == [
        ('Vault, the "first"', None, None),
        ("known", None, False),
    ]
    rejected_df = store.table(intake.REJECTED_LABEL_LINES).read()
    assert collect_tuples(rejected_df, "reason", "line") == [
        ("address", lines[4]),
        ("duplicate", lines[3]),
    ]


def test_registration_does_not_overwrite_existing_table(spark, store, sample_dir):
    add(store.gas, gas("A", 1))
    register_existing_tables(store, Dataset(spark, sample_dir), schemas.TX_GAS)
    assert store.gas.read().count() == 1
