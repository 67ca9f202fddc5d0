"""Small summary tables, materialized so that consumers do not have to scan the swaps."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from swapmill.analytics.sketches import build_signer_sketches
from swapmill.functions.times import window_start_date
from swapmill.operators.prices import (
    PRICE_HISTORY_DAYS,
    combined_prices,
    implied_prices,
)
from swapmill.operators.swaps import filter_target_pools, since
from swapmill.schemas import TOKEN_PRICES, Field, TableSpec
from swapmill.store import Store, Table


def _daily_price_spec(name: str, *fields: Field) -> TableSpec:
    key_fields = tuple(
        field for field in TOKEN_PRICES.fields if field.name in TOKEN_PRICES.key
    )
    return replace(TOKEN_PRICES, name=name, fields=key_fields + fields)


IMPLIED_PRICES = _daily_price_spec(
    "implied_prices",
    Field("observations", "bigint"),
    Field("volume_usd", "double"),
    Field("price_usd", "double"),
)

COMBINED_PRICES = _daily_price_spec(
    "combined_prices",
    Field("price_usd", "double"),
    Field("price_source", "string"),
    Field("offers", "int"),
)

SIGNER_SKETCHES = TableSpec(
    "signer_sketches",
    (
        Field("pool_address", "binary", required=True),
        Field("block_date", "date", required=True),
        Field("signers", "binary", required=True),
    ),
    key=("pool_address", "block_date"),
)


def refresh_implied_prices(store: Store, tokens: DataFrame, feed: DataFrame) -> Table:
    """Overwrite the table of daily prices implied by the stored swaps."""
    table = store.table(IMPLIED_PRICES)
    table.replace(implied_prices(store.raw_swaps.read(), tokens, feed))
    return table


def refresh_combined_prices(
    store: Store, tokens: DataFrame, feed: DataFrame, day: date
) -> Table:
    """Overwrite the table of the best available price per token for the 30 days ending on ``day``."""
    swaps = since(store.raw_swaps.read(), window_start_date(day, PRICE_HISTORY_DAYS))
    table = store.table(COMBINED_PRICES)
    table.replace(combined_prices(swaps, tokens, feed, day))
    return table


def refresh_signer_sketches(
    store: Store, pools: DataFrame, start: date | None = None
) -> Table:
    """Recompute and upsert the target pools' daily signer sketches from ``start`` on, or for all days."""
    swaps = (
        store.raw_swaps.read() if start is None else store.raw_swaps.read_days(start)
    )
    table = store.table(SIGNER_SKETCHES)
    table.upsert(build_signer_sketches(filter_target_pools(swaps, pools)))
    return table
