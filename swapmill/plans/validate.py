"""Store validation: runs all data quality checks and reports an overall status."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.columns import create_literal_df
from swapmill.functions.times import run_date
from swapmill.quality import checks
from swapmill.quality.checks import FAIL, OK
from swapmill.schemas import Field, TableSpec
from swapmill.session import run_in_parallel
from swapmill.store import Store

log = logging.getLogger(__name__)

OVERALL = "overall"

VALIDATION_REPORTS = TableSpec(
    "validation_reports",
    (
        Field("run_time", "timestamp", required=True),
        Field("check_name", "string", required=True),
        Field("status", "string", required=True),
        Field("passed", "boolean", required=True),
        Field("observed", "double"),
    ),
    key=("run_time", "check_name"),
)


def validate_store(store: Store, pools: DataFrame, run_time: datetime) -> DataFrame:
    """Validate the stored swaps, the facts and the day's export, and save the report to the store.

    Returns one row per check plus an overall row, which holds the number of passed checks in
    ``observed`` and passes only if all did. A check that raises is marked failed; the others still run.
    """
    read_swaps = store.raw_swaps.read
    read_facts = store.facts.read
    checks_by_name = {
        "swap_counts": lambda: checks.check_swap_counts(read_swaps(), read_facts()),
        "freshness": lambda: checks.check_freshness(read_swaps(), run_time),
        "pool_coverage": lambda: checks.check_pool_coverage(read_swaps(), pools),
        "enrichment": lambda: checks.check_enrichment(read_facts()),
        "hop_indices": lambda: checks.check_hop_indices(read_facts()),
        "csv_export": lambda: checks.check_export(
            store.spark, store.export_folder, run_date(run_time)
        ),
    }
    results = run_in_parallel(
        store.spark, *[partial(_run_check, *check) for check in checks_by_name.items()]
    )
    passed_count = sum(status != FAIL for _, status, _ in results)
    results.append(
        (
            OVERALL,
            OK if passed_count == len(checks_by_name) else FAIL,
            float(passed_count),
        )
    )
    log.info("%d of %d checks passed", passed_count, len(checks_by_name))

    results_df = create_literal_df(
        store.spark, results, "check_name string, status string, observed double"
    )
    report = results_df.selectExpr(
        "check_name", "status", f"status <> '{FAIL}' AS passed", "observed"
    )
    store.table(VALIDATION_REPORTS).upsert(
        report.withColumn("run_time", F.lit(run_time))
    )
    return report


def get_validation_details(store: Store, pools: DataFrame) -> DataFrame:
    """Return the metrics behind the checks, computed from the currently stored swaps and facts."""
    return checks.validation_details(store.raw_swaps.read(), store.facts.read(), pools)


def _run_check(
    name: str, check: Callable[[], DataFrame]
) -> tuple[str, str, float | None]:
    try:
        result = check().first()
    except Exception:
        log.exception("the check %s could not be completed", name)
        return name, FAIL, None
    return name, result["status"], result["observed"]
