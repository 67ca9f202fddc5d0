"""Builders for small test input rows. All IDs and names are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swapmill import schemas
from swapmill.queries.common import FEED_SCOPE
from swapmill.schemas import TableSpec
from swapmill.store import Table

INPUT_TABLES = (
    schemas.POOL_EVENTS,
    schemas.RAW_SWAPS,
    schemas.TX_GAS,
    schemas.RECEIPTS,
    schemas.TXS,
    schemas.ADDRESS_LABELS,
    schemas.ACCOUNT_CODE,
    schemas.LABELS_CSV,
    schemas.SWAPS_JSON,
    schemas.TOKEN_PRICES,
    schemas.TOKENS,
    schemas.POOLS,
    schemas.REORG_LOGS,
    schemas.LIQUIDITY_CHANGES,
    schemas.SWAP_STATES,
)

_ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.AMOUNT_TYPE: pa.decimal128(38, 0),
    schemas.PRICE_TYPE: pa.decimal128(18, 8),
}


def hash_of(name: object) -> bytes:
    """Return a deterministic 32-byte transaction hash or pool ID."""
    return hashlib.sha256(str(name).encode()).digest()


def address_of(name: object) -> bytes:
    """Return a deterministic 20-byte account or token address."""
    return hash_of(name)[:20]


def utc_ts(day_and_time: str) -> datetime:
    """Parse a day and time such as ``"05 07:08:09"`` into a UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}").replace(tzinfo=UTC)


def swap(
    tx: object, log_index: int = 0, time: str = "10 12:00", **values: object
) -> dict:
    return {
        "block_time": utc_ts(time),
        "block_number": 2_000_000,
        "tx_hash": hash_of(tx),
        "log_index": log_index,
        "pool_address": hash_of("hooked"),
        "token0": address_of("T0"),
        "token1": address_of("T1"),
        "amount0": 100,
        "amount1": -200,
        "sender": address_of("trader"),
        "origin": address_of("trader"),
        "created_at": utc_ts(time),
        **values,
    }


def pool(name: str, **values: object) -> dict:
    return {
        "pool_address": hash_of(name),
        "token0": address_of("T0"),
        "token1": address_of("T1"),
        "fee_bps": 30,
        "hooks": address_of("hook") if name.startswith("hooked") else None,
        "is_target": True,
        **values,
    }


def make_label(
    name: str, flow_source: str | None, is_contract: bool | None, **values: object
) -> dict:
    timestamps = {"created_at": utc_ts("01 00:00"), "updated_at": utc_ts("01 00:00")}
    row = {"address": address_of(name), "label": name, "flow_source": flow_source}
    return {**row, "is_contract": is_contract, **timestamps, **values}


def make_event(
    kind: str, tx: object, params: object, time: str = "10 12:00", **values: object
) -> dict:
    """Build a feed event within ``FEED_SCOPE``. ``params`` is serialised to JSON if it is a dict."""
    return {
        "chain_id": FEED_SCOPE.chain_id,
        "contract": FEED_SCOPE.contract,
        "event_name": kind,
        "block_time": utc_ts(time),
        "block_number": int(utc_ts(time).timestamp()),
        "tx_hash": hash_of(tx),
        "log_index": 0,
        "pool_address": hash_of("hooked"),
        "origin": address_of("trader"),
        "params": json.dumps(params) if isinstance(params, dict) else params,
        **values,
    }


def swap_params(
    amount0: object = 100, amount1: object = -200, **values: object
) -> dict:
    sender = "0x" + address_of("trader").hex()
    return {
        "sender": sender,
        "amount0": str(amount0),
        "amount1": str(amount1),
        "tick": 0,
        **values,
    }


def liquidity_params(
    provider: str, tick_lower: object, tick_upper: object, delta: object
) -> dict:
    sender = "0x" + address_of(provider).hex()
    return {
        "sender": sender,
        "tickLower": tick_lower,
        "tickUpper": tick_upper,
        "liquidityDelta": str(delta),
    }


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``. Missing values default to null."""
    rows = list(rows)

    def build_column(name: str, kind: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if kind.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[kind])

    return pa.table(
        {field.name: build_column(field.name, field.type) for field in spec.fields}
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def add(table: Table, *rows: Mapping) -> None:
    table.append(make_df(table.spark, table.spec, rows))


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by value with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row.values()) for row in collect_dicts(selected_df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
