"""Read and validate the manually maintained CSV file of address labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapmill.functions.columns import with_pushdown_barrier
from swapmill.functions.ids import OPTIONAL_0X, parse_address
from swapmill.operators.ordered import SLICE_POSITIONS, Ordering
from swapmill.operators.ranking import top_per_group
from swapmill.schemas import FLOW_SOURCE_MAX_LENGTH, MAX_LABEL_LENGTH, LABELS_CSV
from swapmill.sources.tables import is_table, read_table

# The CSV columns, in header order.
LABEL_COLUMNS = ("address", "label", "flow_source", "is_contract")

ACCEPTED = "accepted"
SKIPPED = "skipped"

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in LABEL_COLUMNS)

# Quotes are escaped by doubling them; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}

# Spark's CSV reader pads short records and accepts unclosed quotes, so check the format separately.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(LABEL_COLUMNS))}\z"


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id`` and ``line`` from a Parquet table of lines or from the raw CSV file."""
    if is_table(path):
        return read_table(spark, path, LABELS_CSV)
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
    )
    # A split's line count is less than twice its size in bytes, so ids increase across the file.
    row_in_split = F.row_number().over(Window.partitionBy("split").orderBy("row"))
    return lines.select((2 * F.col("split") + row_in_split).alias("line_id"), "line")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its four fields and record any row-level error in ``problem``."""
    record = F.from_csv("line", _RECORD_SCHEMA, _CSV_OPTIONS)
    parsed = with_pushdown_barrier(
        lines, record=record, well_formed=F.col("line").rlike(_RECORD_PATTERN)
    )
    flattened = parsed.select("*", "record.*").withColumn(
        "address", parse_address("address", OPTIONAL_0X)
    )
    problem = f"""CASE
        WHEN line IN ('', '{",".join(LABEL_COLUMNS)}') THEN '{SKIPPED}'
        WHEN NOT well_formed THEN 'field_count'
        WHEN address IS NULL THEN 'address'
        WHEN length(label) > {MAX_LABEL_LENGTH} THEN 'too_long'
        WHEN length(flow_source) > {FLOW_SOURCE_MAX_LENGTH} THEN 'too_long'
        WHEN lower(is_contract) NOT IN ('true', 'false') THEN 'flag'
    END"""
    return flattened.selectExpr(
        "line_id",
        "line",
        f"{problem} AS problem",
        "address",
        "label",
        "flow_source",
        "lower(is_contract) = 'true' AS is_contract",
    )


def validate_label_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its validation ``status``. Label fields are null unless accepted.

    The first valid line for each address is accepted; later ones are marked as duplicates.
    """
    # Give each invalid line a unique key so that it does not affect deduplication.
    dedup_key = F.expr("IF(problem IS NULL, hex(address), CAST(line_id AS string))")
    file_order = Ordering(
        ["contest"], ["line_id"], F.expr(f"floor(line_id / {SLICE_POSITIONS})")
    )
    with_previous = file_order.previous(
        _parse_lines(lines).withColumn("contest", dedup_key), rival="line_id"
    )
    validated = with_previous.withColumn(
        "status",
        F.expr(f"coalesce(problem, IF(rival IS NULL, '{ACCEPTED}', 'duplicate'))"),
    )
    value_exprs = [
        f"IF(status = '{ACCEPTED}', {name}, NULL) AS {name}" for name in LABEL_COLUMNS
    ]
    return validated.selectExpr("line_id", "line", "status", *value_exprs)


def get_accepted_labels(lines: DataFrame) -> DataFrame:
    """Return the first valid label for each address."""
    valid_lines = _parse_lines(lines).where("problem IS NULL")
    return top_per_group(valid_lines, ["address"], ["line_id"], 1).select(
        *LABEL_COLUMNS
    )
