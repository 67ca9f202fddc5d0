"""Enrichment for the manual export, whose swap fields are raw strings from an API.

This intentionally differs from the scheduled fact pipeline: prices are undated, unknown gas
defaults to 0, labels come from the manually maintained file, IDs keep their original formatting,
and any source or column may be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.ids import normalize_hex, to_hex
from swapmill.operators.enrich import LABEL_DEFAULTS, with_hop_index, with_labels
from swapmill.operators.ranking import top_per_group
from swapmill.schemas import FACT_COLUMNS, LOG_KEY, PRICE_TYPE
from swapmill.scratch import checkpoint
from swapmill.sources.responses import SWAP_FIELDS


def enrich_text_swaps(
    swaps: DataFrame,
    gas: DataFrame | None = None,
    tokens: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return the 15 export columns plus ``tx_key``, the lowercase transaction hash without its prefix."""
    has_key_columns = set(LOG_KEY) <= set(swaps.columns)
    swaps = pad_missing_fields(swaps).withColumn("tx_key", normalize_hex("tx_hash"))
    if has_key_columns:
        swaps = with_hop_index(
            checkpoint(deduplicate_swaps(swaps)), transaction="tx_key"
        )
    else:
        swaps = swaps.withColumn("hop_index", F.lit(1))
    swaps = with_file_labels(
        with_base_prices(with_gas_or_zero(swaps, gas), tokens), labels
    )
    return swaps.selectExpr(*FACT_COLUMNS, "tx_key")


def pad_missing_fields(swaps: DataFrame) -> DataFrame:
    """Add any fields missing from the API response as empty string columns."""
    return swaps.withColumns(
        {name: F.lit("") for name in SWAP_FIELDS if name not in swaps.columns}
    )


def deduplicate_swaps(swaps: DataFrame) -> DataFrame:
    """Deduplicate swaps across overlapping responses, keeping the earliest and dropping null keys."""
    valid_swaps = swaps.where("tx_hash IS NOT NULL AND log_index IS NOT NULL")
    arrival_order = ["response_id", "item_no"]
    return top_per_group(valid_swaps, ["tx_key", "log_index"], arrival_order, 1).drop(
        "place", *arrival_order
    )


def with_gas_or_zero(swaps: DataFrame, gas: DataFrame | None) -> DataFrame:
    """Add ``gas_used`` by joining on ``tx_key``; 0 if unknown."""
    if gas is None:
        return swaps.withColumn("gas_used", F.lit(0).cast("bigint"))
    gas_lookup = gas.select(to_hex("tx_hash").alias("tx_key"), "gas_used")
    return swaps.join(gas_lookup, "tx_key", "left").fillna(0, "gas_used")


def with_base_prices(swaps: DataFrame, tokens: DataFrame | None) -> DataFrame:
    """Add both tokens' undated base prices; 0 if unknown."""
    for token_col, price_col in (("token0", "price0_usd"), ("token1", "price1_usd")):
        if tokens is None:
            swaps = swaps.withColumn(price_col, F.lit(0).cast(PRICE_TYPE))
        else:
            price_lookup = tokens.select(to_hex("address"), "base_price_usd").toDF(
                "token_key", price_col
            )
            swaps = swaps.withColumn("token_key", normalize_hex(token_col)).join(
                price_lookup, "token_key", "left"
            )
    return swaps.drop("token_key").fillna(0, ["price0_usd", "price1_usd"])


def with_file_labels(swaps: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``trader`` and its label columns. ``trader`` is lowercased only if ``labels`` is provided."""
    if labels is None:
        defaults = {name: F.lit(value) for name, value in LABEL_DEFAULTS.items()}
        return swaps.withColumns({"trader": F.col("sender"), **defaults})
    keyed_swaps = swaps.withColumns(
        {"trader": F.lower("sender"), "trader_key": normalize_hex("sender")}
    )
    label_lookup = labels.withColumn("address", to_hex("address"))
    return with_labels(keyed_swaps, label_lookup, "trader_key").drop("trader_key")
