"""Tests for CSV exports, the manual export and export validation."""

import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from swapmill import schemas
from swapmill.functions.columns import create_literal_df
from swapmill.plans.export import (
    diff_exports,
    export_facts,
    run_manual_export,
    restore_facts,
)
from swapmill.plans.intake import unpack_responses
from swapmill.plans.validate import VALIDATION_REPORTS, validate_store
from swapmill.quality import checks
from swapmill.queries.common import RUN_DATE, RUN_TIME
from swapmill.schemas import FACT_COLUMNS, SWAP_FACTS
from swapmill.sources.responses import read_responses
from swapmill.store import exports
from swapmill.store.exports import InvalidExportError, read_export_lines
from tests.awkward import EDGE_CASE_STRINGS
from tests.rows import make_df, pool, swap, collect_tuples

HEADER = ",".join(FACT_COLUMNS)


def fact(tx, log_index=0, time="30 12:00", **values):
    enrichment_defaults = {
        "price0_usd": 0,
        "price1_usd": "0.00000001",
        "trader": b"\xab",
        "hop_index": 1,
    }
    return (
        swap(tx, log_index, time, is_contract=True, flow_source="Other")
        | enrichment_defaults
        | values
    )


def list_csv_files(path):
    return sorted(Path(path).glob("*.csv"))


def write_raw_export(export_dir, *file_contents):
    """Write each string as a CSV part file in the export directory for the run date."""
    path = Path(export_dir, "swap_facts_20240131")
    path.mkdir(parents=True)
    for part_number, text in enumerate(file_contents):
        (path / f"part-{part_number}.csv").write_text(text)


def test_csv_record_format(spark, tmp_path):
    ids = dict.fromkeys(["tx_hash", "pool_address", "token0", "token1"], b"\x0f")
    row = fact(
        "a", 3, "05 07:08:09.999", amount0=-(10**37), flow_source=' a,"b"', **ids
    )
    export = export_facts(make_df(spark, SWAP_FACTS, [row]), str(tmp_path), RUN_DATE)
    assert Path(export.path).name == "swap_facts_20240131"
    assert [file.read_text() for file in list_csv_files(export.path)] == [
        f"{HEADER}\n2024-01-05 07:08:09,0f,3,0f,0f,0f,{-(10**37)},-200,"
        '0.00000000,0.00000001,ab,t," a,""b""",1,\n'
    ]


def test_multi_file_export_preserves_sort_order_and_headers(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(exports, "MAX_ROWS_PER_FILE", 4)
    rows = [
        fact(n % 7, n, f"30 0{n % 3}:00", flow_source="two\nlines") for n in range(60)
    ]
    export = export_facts(make_df(spark, SWAP_FACTS, rows), str(tmp_path), RUN_DATE)
    rows.sort(
        key=lambda row: (
            -row["block_time"].timestamp(),
            row["tx_hash"],
            row["log_index"],
        )
    )
    expected_order = [str(row["log_index"]) for row in rows]

    records_by_file = [
        list(csv.DictReader(file.read_text().splitlines(True)))
        for file in list_csv_files(export.path)
    ]
    assert len(records_by_file) >= 15
    assert [
        record["log_index"] for records in records_by_file for record in records
    ] == expected_order
    numbered_log_indexes = [
        (n, line.split(",")[2])
        for n, line in collect_tuples(read_export_lines(spark, export.path))
    ]
    assert numbered_log_indexes == list(enumerate(expected_order, 1))


def test_rerun_overwrites_only_same_day_export(spark, tmp_path):
    export_dir = str(tmp_path)
    yesterday = RUN_DATE - timedelta(days=1)
    for run_date, row_count in ((yesterday, 1), (RUN_DATE, 3), (RUN_DATE, 2)):
        export_facts(
            make_df(spark, SWAP_FACTS, map(fact, range(row_count))),
            export_dir,
            run_date,
        )
    export_paths = sorted(tmp_path.glob("swap_facts_*"))
    assert [path.name[-4:] for path in export_paths] == ["0130", "0131"]
    assert [
        spark.read.csv(str(path), header=True).count() for path in export_paths
    ] == [1, 2]
    assert (
        spark.read.csv(export_dir, header=True, recursiveFileLookup=True).count() == 3
    )


@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        (None, ("fail", False, None, HEADER)),
        (HEADER.replace("trader", "sender"), ("fail", False, None, "trader")),
        (f"{HEADER}\n{',' * 14}\n", ("ok", True, 1, "")),
    ],
)
def test_check_export_reports_missing_columns(spark, tmp_path, text, verdict):
    if text:
        write_raw_export(tmp_path, text)
    result_df = checks.check_export(spark, str(tmp_path), RUN_DATE)
    assert collect_tuples(
        result_df, "status", "passed", "records", "missing_columns"
    ) == [verdict]


def test_diff_exports_reports_added_changed_and_removed_rows(spark, tmp_path):
    export_dir = str(tmp_path)
    yesterday = RUN_DATE - timedelta(days=1)
    export_facts(
        make_df(spark, SWAP_FACTS, [fact("a", n) for n in (1, 2, 3)]),
        export_dir,
        yesterday,
    )
    current_rows = [
        fact("a", 2),
        fact("a", 3, flow_source="", gas_used=0),
        fact("a", 4),
    ]
    export_facts(make_df(spark, SWAP_FACTS, current_rows), export_dir, RUN_DATE)
    assert collect_tuples(
        diff_exports(spark, export_dir, yesterday, RUN_DATE).drop("tx_hash")
    ) == [
        (1, "removed", None),
        (3, "changed", "flow_source,gas_used"),
        (4, "added", None),
    ]


def test_edge_case_strings_round_trip_through_export_and_restore(spark, store):
    rows = [
        fact(n, flow_source=text, amount1=10**38 - 1)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    facts_df = make_df(spark, SWAP_FACTS, rows)
    export_facts(facts_df, store.export_folder, RUN_DATE)
    restore_facts(store, store.export_folder, RUN_DATE)
    assert collect_tuples(store.facts.read(), *FACT_COLUMNS) == collect_tuples(
        facts_df, *FACT_COLUMNS
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        (None, InvalidExportError, "no export"),
        (HEADER.replace("trader", "sender"), InvalidExportError, "lacks trader"),
        (
            f"{HEADER}\n2024-01-05,0f,3,0f,0f,0f,1.5,2,0,0,ab,t,x,1,",
            PySparkException,
            "amount0: 1.5",
        ),
    ],
)
def test_restore_rejects_invalid_export(store, text, error, message):
    if text:
        write_raw_export(store.export_folder, text)
    with pytest.raises(error, match=message):
        restore_facts(store, store.export_folder, RUN_DATE)
    assert store.facts.version() == 0


def test_manual_export_reads_json_and_csv_and_skips_missing_sources(spark, tmp_path):
    sender = "0x" + "AB" * 20
    swaps = [
        {"tx_hash": tx, "log_index": n, "sender": sender}
        for tx, n in (("0xB", 10), ("b", 9))
    ]
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    (responses_dir / "1.json").write_text(
        json.dumps({"data": {"swaps": swaps}}, indent=2)
    )
    (responses_dir / "2.json").write_text(
        json.dumps({"data": {"swaps": [swaps[0] | {"sender": "late"}]}})
    )
    (responses_dir / "3.json").write_text(
        json.dumps({"errors": [], "data": {"swaps": swaps}})
    )
    (tmp_path / "labels.csv").write_text(f"{sender},Name,Desk,TRUE\n")

    source_paths = {
        "gas": str(tmp_path / "absent.parquet"),
        "labels": str(tmp_path / "labels.csv"),
    }
    export = run_manual_export(
        spark, str(responses_dir), str(tmp_path), date(2024, 2, 1), **source_paths
    )
    assert export.rows == 2
    assert list_csv_files(export.path)[0].read_text().splitlines() == [
        HEADER,
        f",b,9,,,,,,0.00000000,0.00000000,{sender.lower()},t,Desk,1,0",
        f",0xB,10,,,,,,0.00000000,0.00000000,{sender.lower()},t,Desk,2,0",
    ]
    assert unpack_responses(read_responses(spark, str(responses_dir))).failed == 1


def test_manual_export_defaults_hop_index_to_one_without_log_index(spark, tmp_path):
    swaps_df = create_literal_df(
        spark, [("0xB", "5"), ("0xB", "6")], "tx_hash string, amount0 string"
    )
    export = run_manual_export(spark, swaps_df, str(tmp_path), RUN_DATE)
    lines = [
        line
        for file in list_csv_files(export.path)
        for line in file.read_text().splitlines()[1:]
    ]
    record_template = '"",0xB,"","","","",{},"",0.00000000,0.00000000,"",f,Other,1,0'
    assert sorted(lines) == [record_template.format(5), record_template.format(6)]


def test_unpack_responses_preserves_numeric_precision_and_rejects_malformed_json(spark):
    numbers = ["123456789012345678901234567890.50", "1234567890" * 4, "-1E+2"]
    swaps_json = ", ".join(
        f'{{"amount0" : {number}, "sender": "\\"amount1\\":7,"}}' for number in numbers
    )
    bodies = [
        f'{{"data":{{"swaps":[{swaps_json}{suffix}]}}}}' for suffix in ("", ", 5")
    ]
    bodies += [bodies[0] + ',"errors":[{}]', bodies[0].replace("-1E", "-01E")]
    unpacked = unpack_responses(
        create_literal_df(spark, enumerate(bodies), "response_id bigint, body string")
    )
    assert unpacked.failed == 2
    assert collect_tuples(
        unpacked.swaps.where("item_no <= 3"),
        "response_id",
        "item_no",
        "amount0",
        "sender",
    ) == [
        (response_id, item_no, number, '"amount1":7,')
        for response_id in (0, 1)
        for item_no, number in enumerate(numbers, 1)
    ]


def test_manual_export_writes_nothing_without_swaps(spark, tmp_path, empty_dir):
    assert (
        run_manual_export(
            spark, f"{empty_dir}/swaps_json.parquet", str(tmp_path), RUN_DATE
        )
        is None
    )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("time", "status"), [("30 02:00:00", "ok"), ("30 01:59:59", "fail")]
)
def test_freshness_threshold_is_24_hours_inclusive(spark, time, status):
    swaps_df = make_df(spark, schemas.RAW_SWAPS, [swap("a", time=time)])
    assert collect_tuples(checks.check_freshness(swaps_df, RUN_TIME), "status") == [
        (status,)
    ]


class TestValidation:
    @pytest.fixture
    def not_ok(self, spark, store):
        """Populate the store without an export; return a function that validates it and returns non-ok checks."""
        store.raw_swaps.append(
            make_df(spark, schemas.RAW_SWAPS, [swap(n, time="30 12") for n in "ab"])
        )
        store.facts.append(make_df(spark, SWAP_FACTS, [fact("a")]))

        def run_validation():
            report_df = validate_store(
                store, make_df(spark, schemas.POOLS, [pool("hooked")]), RUN_TIME
            )
            return dict(
                collect_tuples(
                    report_df.where("status <> 'ok'"), "check_name", "status"
                )
            )

        return run_validation

    def test_empty_export_with_reordered_and_extra_columns_passes(self, store, not_ok):
        write_raw_export(
            store.export_folder, ",".join(["note", *reversed(FACT_COLUMNS)]) + "\n"
        )
        assert not_ok() == {"swap_counts": "warn"}
        assert (
            collect_tuples(store.table(VALIDATION_REPORTS).read(), "passed")
            == [(True,)] * 7
        )

    def test_invalid_header_in_one_file_fails(self, store, not_ok):
        record = "," * 14 + "\n"
        invalid_header = HEADER.replace("trader", "x")
        write_raw_export(
            store.export_folder,
            f"{HEADER}\n{record * 2}",
            f"{invalid_header}\n{record}",
        )
        assert not_ok() == {
            "swap_counts": "warn",
            "csv_export": "fail",
            "overall": "fail",
        }

    def test_exception_in_one_check_does_not_affect_others(
        self, store, not_ok, monkeypatch
    ):
        monkeypatch.setattr(
            checks,
            "check_enrichment",
            lambda facts_df: facts_df.select("no_such_column"),
        )
        expected_failures = dict.fromkeys(
            ["enrichment", "csv_export", "overall"], "fail"
        )
        assert not_ok() == {"swap_counts": "warn", **expected_failures}
