"""Read and parse raw API responses, each a JSON document containing a list of swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.documents import (
    parse_json,
    with_json_object,
    quote_json_numbers,
)
from swapmill.schemas import SWAPS_JSON
from swapmill.sources.tables import is_table, read_table

# The fields that the API returns for a swap.
SWAP_FIELDS = (
    "block_time",
    "tx_hash",
    "log_index",
    "pool_address",
    "token0",
    "token1",
    "amount0",
    "amount1",
    "sender",
)

_SWAP_SCHEMA = f"struct<{', '.join(f'{name} string' for name in SWAP_FIELDS)}>"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``response_id`` and ``body`` from a Parquet table or from one JSON file per response.

    A file's path is used as its id, so file name order is treated as arrival order.
    """
    if is_table(path):
        return read_table(spark, path, SWAPS_JSON)
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_path AS response_id", "value AS body")


def parse_responses(responses: DataFrame, list_name: str = "swaps") -> DataFrame:
    """Parse ``data.<list_name>`` into ``swaps``, which is null for failed or malformed responses.

    A response with an ``errors`` key is treated as failed, even if it contains partial data.
    """
    response_schema = f"data struct<`{list_name}` array<{_SWAP_SCHEMA}>>, errors string"
    # Spark parses unquoted numbers as doubles even for string columns, which can lose precision.
    body = quote_json_numbers(
        "body", [name for name in SWAP_FIELDS if name != "log_index"]
    )
    parsed = with_json_object(responses, "response", body, response_schema)

    # The body is only reparsed in two rare cases: to detect an errors key whose value is null,
    # and to handle a list with elements that are not objects.
    is_failed = F.expr(
        """response IS NULL OR response.errors IS NOT NULL
        OR (contains(body, '"errors"') AND array_contains(json_object_keys(body), 'errors'))"""
    )
    elements = parse_json(body, f"data struct<`{list_name}` array<variant>>")["data"][
        list_name
    ]
    fallback_swaps = F.transform(
        elements, lambda element: element.try_cast(_SWAP_SCHEMA)
    )
    swaps = F.when(
        ~is_failed, F.coalesce(F.col("response.data")[list_name], fallback_swaps)
    )
    return parsed.select("response_id", swaps.alias("swaps"))


def explode_swaps(parsed: DataFrame) -> DataFrame:
    """Return one row per swap with a 1-based ``item_no``. Only ``log_index`` is cast from string."""
    exploded = parsed.selectExpr(
        "response_id", "posexplode_outer(swaps) AS (position, swap)"
    )
    swaps = exploded.where("position IS NOT NULL").selectExpr(
        "response_id", "position + 1 AS item_no", "swap.*"
    )
    return swaps.withColumn("log_index", F.expr("try_cast(log_index AS int)"))
