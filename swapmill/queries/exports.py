"""Queries that write a CSV export and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill import schemas
from swapmill.functions.ids import format_for_display
from swapmill.plans.export import (
    export_facts,
    run_manual_export,
    read_manual_export,
    restore_facts,
)
from swapmill.quality.checks import check_export
from swapmill.queries.common import (
    RUN_DATE,
    build_all_facts,
    scratch_store,
    read_stored_facts,
)
from swapmill.scratch import checkpoint, new_scratch_path
from swapmill.sources.tables import Dataset
from swapmill.store.exports import read_export_lines


def export_facts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts to the daily CSV snapshot and return its numbered records."""
    facts = checkpoint(build_all_facts(Dataset(spark, data_dir)))
    export = export_facts(facts, new_scratch_path(spark, "exports"), RUN_DATE)
    return read_export_lines(spark, export.path)


def check_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily snapshot is readable and has all 15 columns, and report its record count."""
    export_dir = new_scratch_path(spark, "exports")
    export_facts(
        checkpoint(build_all_facts(Dataset(spark, data_dir))), export_dir, RUN_DATE
    )
    return check_export(spark, export_dir, RUN_DATE)


def restore_facts_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the typed fact table into an empty store using only the daily snapshot."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    export_facts(checkpoint(build_all_facts(data)), store.export_folder, RUN_DATE)
    restore_facts(store, store.export_folder, RUN_DATE)
    return format_for_display(read_stored_facts(store))


def adhoc_enrich_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manual export and return the API swaps with gas, base prices, file labels and hop indices."""
    data = Dataset(spark, data_dir)
    export = run_manual_export(
        spark,
        data.path(schemas.SWAPS_JSON),
        new_scratch_path(spark, "exports"),
        RUN_DATE,
        gas=data.path(schemas.TX_GAS),
        tokens=data.path(schemas.TOKENS),
        labels=data.path(schemas.LABELS_CSV),
    )
    return read_manual_export(spark, export).withColumn(
        "log_index", F.expr("int(log_index)")
    )
