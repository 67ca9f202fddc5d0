"""Queries that look up records in a store by id or with SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.ids import format_for_display
from swapmill.plans import lookups
from swapmill.plans.refresh import daily_refresh
from swapmill.queries.common import (
    LOOKUP_TABLES,
    RUN_TIME,
    scratch_store,
    build_store_after_two_runs,
)
from swapmill.schemas import ADDRESS_LABELS, RAW_SWAPS, TX_GAS
from swapmill.sources.tables import Dataset

# Join conditions between each main table (alias ``t``) and the raw swaps (alias ``s``).
_SWAP_JOIN_CONDITIONS = {
    "raw_swaps": "t.tx_hash = s.tx_hash AND t.log_index = s.log_index",
    "swap_facts": "t.tx_hash = s.tx_hash AND t.log_index = s.log_index",
    "tx_gas": "t.tx_hash = s.tx_hash",
    "address_labels": "t.address = s.sender",
    "token_prices": "t.token_address = s.token0 AND t.price_date = date(s.block_time)",
}

STORE_CONTENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count_if(own) AS row_count, count_if(NOT own) AS swaps_covered
    FROM (
        SELECT true AS own FROM {table}
        UNION ALL
        SELECT false FROM raw_swaps s LEFT SEMI JOIN {table} t ON {condition}
    )"""
    for table, condition in _SWAP_JOIN_CONDITIONS.items()
)


def lookup_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pool with the most swaps by hex id and return its full stored history, newest first."""
    store = scratch_store(Dataset(spark, data_dir), RAW_SWAPS)
    return format_for_display(
        lookups.pool_history(
            store, _most_frequent_id(store.raw_swaps.read(), "pool_address")
        )
    )


def lookup_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the transaction with the most facts by hex hash and return its legs and facts."""
    store = build_store_after_two_runs(Dataset(spark, data_dir))
    legs = lookups.transaction_legs(
        store, _most_frequent_id(store.facts.read(), "tx_hash")
    )
    return format_for_display(legs.where(F.lit(store.facts.has_files())))


def query_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the main tables' row counts and swap coverage before a nightly run, after it and after a rerun."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, *LOOKUP_TABLES)
    stage_results = []
    for stage in ("before", "after", "repeat"):
        if stage_results:
            daily_refresh(store, data, RUN_TIME)
        stage_results.append(
            store.sql(STORE_CONTENTS_SQL).select(F.lit(stage).alias("stage"), "*")
        )
    return reduce(DataFrame.union, stage_results)


def fetch_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending fetcher requests, oldest first, in batches of 100."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, TX_GAS, ADDRESS_LABELS)
    return lookups.write_work_list(
        store, data.receipts, data.transactions, data.account_code
    ).read()


def _most_frequent_id(df: DataFrame, name: str) -> str:
    """Return the most frequent id in column ``name`` (smallest on ties) as uppercase hex, to mimic user input."""
    top_row = df.groupBy(name).count().orderBy(F.desc("count"), name).first()
    return "0x" + (top_row[name].hex().upper() if top_row else "")
