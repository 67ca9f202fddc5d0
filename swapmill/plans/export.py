"""Jobs that export, restore and diff the daily CSV snapshot of the facts, plus the manual export."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill import schemas
from swapmill.functions.columns import create_empty_df, parse_sort_orders
from swapmill.operators.conform import cast_to_schema
from swapmill.operators.swaps import NEWEST_FIRST
from swapmill.operators.text_enrich import enrich_text_swaps
from swapmill.quality.comparisons import diff_export_rows
from swapmill.scratch import checkpoint
from swapmill.session import configure_session
from swapmill.sources.label_file import get_accepted_labels, read_label_lines
from swapmill.sources.responses import parse_responses, read_responses, explode_swaps
from swapmill.sources.tables import read_table
from swapmill.store import Store
from swapmill.store.exports import Export, get_export_path, read_export, write_export
from swapmill.store.files import FileSystem

log = logging.getLogger(__name__)


def export_facts(facts: DataFrame, folder: str, day: date) -> Export:
    """Write all facts, newest first, as the export for ``day``.

    A range sort reads its input twice, so materialize ``facts`` first unless it is a stored table.
    """
    export = write_export(facts.orderBy(*parse_sort_orders(NEWEST_FIRST)), folder, day)
    log.info("exported %d facts to %s", export.rows, export.path)
    return export


def restore_facts(store: Store, folder: str, day: date) -> int:
    """Overwrite the stored facts with the export for ``day``.

    A missing export, missing column, malformed value or duplicate key fails the job and
    leaves the stored facts unchanged.
    """
    records = read_export(store.spark, get_export_path(store.spark, folder, day))
    restored_count = store.facts.replace(cast_to_schema(records, schemas.SWAP_FACTS))
    log.info("restored %d facts", restored_count)
    return restored_count


def diff_exports(
    spark: SparkSession, folder: str, from_day: date, to_day: date
) -> DataFrame:
    """Return the row changes that turn the export for ``from_day`` into the export for ``to_day``."""
    snapshots = [
        read_export(spark, get_export_path(spark, folder, day))
        for day in (from_day, to_day)
    ]
    return diff_export_rows(*snapshots).withColumn(
        "log_index", F.expr("int(log_index)")
    )


def run_manual_export(
    spark: SparkSession,
    swaps: str | DataFrame,
    folder: str,
    day: date,
    *,
    gas: str | None = None,
    tokens: str | None = None,
    labels: str | None = None,
) -> Export | None:
    """Enrich swaps from an API and export them sorted by hash and log index. No store is required.

    ``swaps`` is either the path to the landed responses or a DataFrame of swaps parsed from them.
    The gas table, token list and label file are optional: defaults are used when a path is omitted
    or does not exist. Nothing is written if there are no swaps.
    """
    configure_session(spark)
    if isinstance(swaps, str):
        swaps = explode_swaps(parse_responses(read_responses(spark, swaps)))
    enriched = enrich_text_swaps(
        swaps,
        read_table(spark, gas, schemas.TX_GAS) if _input_exists(spark, gas) else None,
        (
            read_table(spark, tokens, schemas.TOKENS)
            if _input_exists(spark, tokens)
            else None
        ),
        (
            get_accepted_labels(read_label_lines(spark, labels))
            if _input_exists(spark, labels)
            else None
        ),
    )
    sorted_swaps = checkpoint(enriched).orderBy("tx_key", "log_index")
    export = write_export(sorted_swaps, folder, day, skip_empty=True)
    if export is None:
        log.warning("there are no swaps, so nothing was exported")
    else:
        log.info("exported %d swaps to %s", export.rows, export.path)
    return export


def read_manual_export(spark: SparkSession, export: Export | None) -> DataFrame:
    """Read a manual export, keeping API fields as strings and casting the enrichment columns."""
    if export is None:
        records = create_empty_df(
            spark, ", ".join(f"{name} string" for name in schemas.FACT_COLUMNS)
        )
    else:
        records = read_export(spark, export.path)
    typed_columns = ("price0_usd", "price1_usd", "is_contract", "hop_index", "gas_used")
    return records.withColumns(
        {
            f.name: F.col(f.name).cast(f.type)
            for f in schemas.SWAP_FACTS.fields
            if f.name in typed_columns
        }
    )


def _input_exists(spark: SparkSession, path: str | None) -> bool:
    if path is None:
        return False
    exists = FileSystem(spark, path).exists(path)
    if not exists:
        log.warning("%s does not exist, so the export goes without it", path)
    return exists
