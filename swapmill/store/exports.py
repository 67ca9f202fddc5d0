"""Write and read dated, ordered CSV exports.

Each day's export is the directory ``<folder>/swap_facts_YYYYMMDD``, readable by any standard CSV
reader. Every part file has a header, and sorting the files by name gives the row order. When a
rerun replaces an export, the previous one is archived under ``<folder>/_superseded``.
"""

from __future__ import annotations

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from swapmill.functions.ids import format_for_display
from swapmill.schemas import FACT_COLUMNS, PRICE_TYPE
from swapmill.scratch import broadcast_if_small, checkpoint
from swapmill.store.files import FileSystem
from swapmill.store.versions import ConcurrentWriteError

# Quoted fields may contain line breaks, so the files are not splittable and must stay small.
MAX_ROWS_PER_FILE = 1_000_000

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader only distinguishes an empty field from a quoted empty string if nullValue is set to a
# distinct value. This sentinel uses Unicode noncharacters, which do not occur in normal text.
_NULL_SENTINEL = "\ufdd0\ufdd1"

# SQL expressions that format the types with no standard CSV representation.
_FORMAT_EXPRS = {
    "timestamp": "date_format({0}, 'yyyy-MM-dd HH:mm:ss')",
    "boolean": "CASE {0} WHEN true THEN 't' WHEN false THEN 'f' END",
    PRICE_TYPE: "CAST({0} AS string)",
}


class InvalidExportError(ValueError):
    """Raised when an export does not exist or is missing required columns."""

    def __init__(self, message: str, missing_columns: list[str]):
        super().__init__(message)
        self.missing_columns = missing_columns


class Export(NamedTuple):
    """The path and row count of a published export."""

    path: str
    rows: int


def _export_name(day: date) -> str:
    return f"swap_facts_{day:%Y%m%d}"


def write_export(
    df: DataFrame, folder: str, day: date, skip_empty: bool = False
) -> Export | None:
    """Publish the 15 fact columns of the pre-sorted ``df`` as the export for ``day``.

    Replaces any existing export for that day. If ``skip_empty`` is set and ``df`` is empty,
    publishes nothing and returns None.
    """
    formatted_df = format_for_display(df.select(*FACT_COLUMNS))
    formatted_df = formatted_df.selectExpr(
        *[
            f"{_FORMAT_EXPRS.get(dtype, '{0}').format(name)} AS {name}"
            for name, dtype in formatted_df.dtypes
        ]
    )
    observation = Observation()
    writer = formatted_df.observe(observation, F.expr("count(*) AS rows")).write
    fs = FileSystem(df.sparkSession, folder)
    staging_name = f"_draft-{uuid.uuid4().hex}"
    try:
        writer = writer.options(
            header=True, maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS
        )
        writer.csv(f"{folder}/{staging_name}")
        count = observation.get["rows"]
        return (
            None
            if skip_empty and not count
            else Export(_publish(fs, folder, staging_name, day), count)
        )
    finally:
        fs.remove(f"{folder}/{staging_name}")


def _publish(fs: FileSystem, folder: str, staging_name: str, day: date) -> str:
    """Archive any existing export for ``day``, then rename the staging directory into place."""
    target = f"{folder}/{_export_name(day)}"
    archive_dir = f"{folder}/_superseded/{uuid.uuid4().hex}"
    if fs.exists(target):
        fs.make_folder(archive_dir)
        fs.rename(target, f"{archive_dir}/{_export_name(day)}")
    renamed = not fs.exists(target) and fs.rename(f"{folder}/{staging_name}", target)
    # If the target was created concurrently, the rename nests the (still hidden) staging directory in it.
    if not renamed or fs.exists(f"{target}/{staging_name}"):
        raise ConcurrentWriteError(f"another job published {target} first")
    return target


def get_export_path(spark: SparkSession, folder: str, day: date) -> str:
    """Return the export directory for ``day``, raising if it does not exist."""
    path = f"{folder}/{_export_name(day)}"
    if not FileSystem(spark, folder).exists(path):
        raise InvalidExportError(f"there is no export at {path}", FACT_COLUMNS)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the 15 fact columns at ``path`` as strings, ignoring column order and extra columns."""
    options = {
        "header": True,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        **_CSV_OPTIONS,
    }
    schema = spark.read.options(**options).csv(path).schema
    missing = [name for name in FACT_COLUMNS if name not in schema.names]
    if missing:
        raise InvalidExportError(
            f"the export at {path} lacks {', '.join(missing)}", missing
        )
    # With enforceSchema disabled, Spark validates each file's header against the schema.
    reader = spark.read.options(enforceSchema=False, mode="FAILFAST", **options).schema(
        schema
    )
    return reader.csv(path).select(*FACT_COLUMNS)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each export record as a CSV ``line``, with a ``line_no`` that is sequential across files.

    Each file is read by a single task, so its rows get consecutive IDs. The rows are checkpointed
    with those IDs, and a per-file offset table converts them to line numbers without a shuffle.
    """
    export_df = read_export(spark, path)
    lines_df = checkpoint(
        export_df.select(
            F.col("_metadata.file_name").alias("file"),
            F.monotonically_increasing_id().alias("row_id"),
            F.to_csv(F.struct(*FACT_COLUMNS), _CSV_OPTIONS).alias("line"),
        )
    )
    file_stats_df = lines_df.groupBy("file").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    preceding_lines = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    offsets_df = file_stats_df.select(
        "file", (preceding_lines - F.col("first_id") + 1).alias("shift")
    )
    offsets_df = broadcast_if_small(offsets_df, len(export_df.inputFiles()))
    return lines_df.join(offsets_df, "file").selectExpr(
        "row_id + shift AS line_no", "line"
    )
