from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from swapmill.functions.columns import create_literal_df
from swapmill.operators.conform import split_by_schema
from swapmill.plans.maintenance import cluster_table
from swapmill.schemas import ADDRESS_LABELS, RAW_SWAPS, TOKEN_PRICES
from swapmill.store import BatchId, DuplicateKeyError, Store
from swapmill.store.versions import (
    ConcurrentWriteError,
    StagedVersion,
    VersionDirectory,
)
from tests.rows import (
    address_of,
    make_arrow_table,
    make_df,
    hash_of,
    make_label,
    collect_dicts,
    swap,
    collect_tuples,
)


def get_input_files(df):
    return {Path(uri.removeprefix("file:")) for uri in df.inputFiles()}


def test_unwritten_table_reads_as_empty(store):
    assert store.raw_swaps.read().columns == RAW_SWAPS.columns
    assert (store.raw_swaps.read().count(), store.raw_swaps.version()) == (0, 0)


def test_insert_new_preserves_existing_rows_and_is_idempotent(spark, store):
    table = store.raw_swaps
    table.insert_new(make_df(spark, RAW_SWAPS, [swap("a", amount0=1)]))
    incoming_df = make_df(
        spark, RAW_SWAPS, [swap("a", amount0=2), swap("a", 1, amount0=3)]
    )
    assert [table.insert_new(incoming_df), table.insert_new(incoming_df)] == [1, 0]
    assert (collect_tuples(table.read(), "amount0"), table.version()) == (
        [(1,), (3,)],
        2,
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, store):
    table = store.raw_swaps
    table.append(
        make_df(spark, RAW_SWAPS, [swap("a", time="01 10"), swap("b", time="02 10")])
    )
    second_day_files = get_input_files(table.read(["2024-01-02"]))
    changes = [swap("a", time="01 10", amount0=7), swap("c", time="02 10", amount0=8)]
    table.upsert(make_df(spark, RAW_SWAPS, changes))
    assert collect_tuples(table.read(), "amount0") == [(7,), (8,), (100,)]
    assert second_day_files < get_input_files(table.read())


@pytest.mark.parametrize("adopted", [False, True])
def test_insert_new_deduplicates_keys_across_partitions(
    spark, store, tmp_path, adopted
):
    initial_df = make_df(spark, RAW_SWAPS, [swap("a", time="01 10")])
    initial_df.write.parquet(str(tmp_path / "swaps"))
    store.raw_swaps.create(adopt=str(tmp_path / "swaps") if adopted else None)
    store.raw_swaps.insert_new(initial_df)
    store.raw_swaps.insert_new(make_df(spark, RAW_SWAPS, [swap("a", time="02 10")]))
    assert collect_tuples(store.raw_swaps.read(), "day(block_time)") == [(1,)]


def test_sparse_changes_write_small_patch_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("swapmill.store.table.MAX_PATCH_ROWS", 20)
    table, expected = store.labels, {}

    def upsert_and_verify(label_ids, flow_source):
        expected.update({f"n{n}": flow_source for n in label_ids})
        rows = [make_label(f"n{n}", flow_source, False) for n in label_ids]
        rows_written = table.upsert(make_df(spark, ADDRESS_LABELS, rows))
        assert collect_tuples(table.read(), "label", "flow_source") == sorted(
            expected.items()
        )
        return rows_written

    upsert_and_verify(range(500), "first")
    original_files = get_input_files(table.read())
    assert [
        upsert_and_verify(range(0, 500, 50), "second"),
        upsert_and_verify([0, 1, 500], "third"),
    ] == [10, 12]
    assert (
        table.patch(
            make_df(spark, ADDRESS_LABELS, []),
            table.read().where("label IN ('n1', 'n2')"),
        )
        == 13
    )
    del expected["n1"], expected["n2"]
    assert (
        original_files < get_input_files(table.read()) and table.read().count() == 499
    )
    assert upsert_and_verify(
        range(600, 630), "new"
    ) == 43 and original_files < get_input_files(table.read())
    assert upsert_and_verify(range(100, 110), "fourth") == 529
    assert not original_files & get_input_files(table.read())


def test_changes_between_versions_exclude_unchanged_rewritten_rows(spark, store):
    table = store.raw_swaps
    table.append(
        make_df(spark, RAW_SWAPS, [swap("a", amount0=1), swap("b", amount0=2)])
    )
    cluster_table(table)
    table.upsert(make_df(spark, RAW_SWAPS, [swap("b", amount0=3)]))
    assert table.changes(1, 2).added.isEmpty() and table.changes(1, 2).removed is None
    assert [collect_tuples(df, "amount0") for df in table.changes(1, 3)] == [
        [(3,)],
        [(2,)],
        [(1,), (3,)],
    ]


def test_sql_reads_latest_table_versions_and_is_read_only(spark, store):
    notes = store.table(replace(ADDRESS_LABELS, name="notes"))
    query = "WITH n AS (SELECT * FROM notes) SELECT flow_source, (SELECT count(*) FROM swap_facts) FROM n;"
    for flow_source in ("old", "new"):
        notes.upsert(
            make_df(spark, ADDRESS_LABELS, [make_label("a", flow_source, False)])
        )
        assert collect_tuples(Store(spark, store.location).sql(query)) == [
            (flow_source, 0)
        ]
    for statement in ("INSERT INTO notes SELECT * FROM notes", "DROP VIEW notes"):
        with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
            store.sql(statement)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.labels.replace(
        make_df(spark, ADDRESS_LABELS, [make_label("old", "EOA", False)])
    )
    snapshot_df = store.labels.read()
    store.labels.replace(
        make_df(spark, ADDRESS_LABELS, [make_label("new", "EOA", False)])
    )
    assert collect_tuples(snapshot_df, "label") + collect_tuples(
        store.labels.read(), "label"
    ) == [("old",), ("new",)]


def test_replace_with_empty_df_truncates_table(spark, store):
    store.labels.replace(
        make_df(spark, ADDRESS_LABELS, [make_label("old", "EOA", False)])
    )
    store.labels.replace(make_df(spark, ADDRESS_LABELS, []))
    assert store.labels.read().count() == 0


def test_failed_write_rolls_back_and_removes_staged_files(spark, store):
    store.raw_swaps.append(make_df(spark, RAW_SWAPS, [swap("a")]))
    with pytest.raises(PySparkException, match="raw_swaps.sender is required"):
        store.raw_swaps.replace(
            make_df(spark, RAW_SWAPS, [swap("b"), swap("c", sender=None)])
        )
    assert collect_tuples(store.raw_swaps.read(), "tx_hash") == [(hash_of("a"),)]
    assert list(Path(store.location).rglob("_draft*")) == []


def test_replace_rejects_duplicate_keys(spark, store):
    price = {
        "price_date": date(2024, 1, 5),
        "token_address": address_of("T0"),
        "price_usd": 1,
    }
    with pytest.raises(DuplicateKeyError, match=address_of("T0").hex()):
        store.prices.replace(
            make_df(spark, TOKEN_PRICES, [price, price | {"price_usd": 2}])
        )
    assert store.prices.version() == 0


def test_batch_is_applied_once_per_stream(spark, store):
    df = make_df(spark, RAW_SWAPS, [swap("a")])
    batch_ids = [
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("two", 0),
        BatchId("one", 1),
    ]
    assert [store.raw_swaps.append(df, batch_id) for batch_id in batch_ids] == [
        1,
        0,
        1,
        1,
    ]


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    versions = VersionDirectory(spark, str(tmp_path))
    with StagedVersion(versions, 1) as first, StagedVersion(versions, 1) as second:
        for staged, text in ((first, "first"), (second, "second")):
            versions.files.write_text(f"{staged.path}/note", text)
        first.publish()
        with pytest.raises(ConcurrentWriteError):
            second.publish()
    assert (
        versions.files.read_text(f"{versions.path(versions.latest())}/note") == "first"
    )


def test_external_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    source = tmp_path / "labels.parquet"
    pq.write_table(
        make_arrow_table(
            ADDRESS_LABELS, [make_label(name, "EOA", False) for name in "abcde"]
        ),
        source,
    )
    original_bytes = source.read_bytes()
    store.labels.create(adopt=str(source))
    assert get_input_files(store.labels.read()) == {source}
    store.labels.upsert(
        make_df(spark, ADDRESS_LABELS, [make_label("a", "Contract", True)])
    )
    is_contract_by_label = dict(
        collect_tuples(store.labels.read(), "label", "is_contract")
    )
    assert is_contract_by_label == {name: name == "a" for name in "abcde"}
    assert store.labels.read().count() == 5
    assert source.read_bytes() == original_bytes


def test_reopened_table_keeps_original_bucket_count(spark, store):
    labels_df = make_df(
        spark, ADDRESS_LABELS, [make_label(f"n{n}", "EOA", False) for n in range(20)]
    )
    store.labels.append(labels_df)
    reopened_store = Store(spark, store.location, buckets=7)
    assert reopened_store.labels.insert_new(labels_df) == 0


def test_clustering_writes_one_sorted_file_per_partition(spark, store):
    rows = [
        swap(n, time=f"0{1 + n % 2} {23 - n:02d}", pool_address=hash_of(n % 3))
        for n in range(12)
    ]
    for batch in (rows[:5], rows[5:]):
        store.raw_swaps.append(make_df(spark, RAW_SWAPS, batch))
    assert [cluster_table(store.raw_swaps), cluster_table(store.raw_swaps)] == [12, 12]
    (file,) = get_input_files(
        store.raw_swaps.read_days(date(2024, 1, 2), date(2024, 1, 2))
    )
    assert file.parent.name == "block_date=2024-01-02"
    sort_keys = [
        (r["pool_address"], r["block_time"])
        for r in pq.ParquetFile(file).read().to_pylist()
    ]
    assert (len(sort_keys), sort_keys) == (6, sorted(sort_keys))


def test_defaults_fill_omitted_columns_but_not_nulls(spark, store):
    store.labels.append(
        create_literal_df(spark, [(b"a", None)], "address binary, is_contract boolean")
    )
    assert collect_tuples(store.labels.read(), "flow_source", "is_contract") == [
        ("Other", None)
    ]


def test_split_by_schema_casts_strings_and_reports_rejection_reasons(spark):
    rows = [
        ("0xAB", "é" * 100, "t"),
        (None, "", "t"),
        ("abc", "", "t"),
        ("ab", "x" * 101, "?"),
    ]
    raw_df = create_literal_df(
        spark, rows, "address string, flow_source string, is_contract string"
    )
    valid_df, rejected_df = split_by_schema(
        raw_df, replace(ADDRESS_LABELS, fields=ADDRESS_LABELS.fields[:4])
    )
    assert collect_tuples(valid_df) == [(b"\xab", None, "é" * 100, True)]
    assert [(row["address"], row["reason"]) for row in collect_dicts(rejected_df)] == [
        (None, "address: missing"),
        ("abc", "address: malformed"),
        ("ab", "flow_source: too long"),
    ]
