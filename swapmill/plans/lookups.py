"""Lookup queries against a store, and the work list of pending on-chain requests for the fetchers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.functions.ids import to_prefixed_hex, to_hex
from swapmill.operators.gas import transactions_without_gas, parse_successful_lookups
from swapmill.operators.labels import contract_candidates
from swapmill.operators.ranking import number_rows, top_rows
from swapmill.operators.swaps import NEWEST_FIRST, filter_by_pool, get_transaction_legs
from swapmill.quality.audits import LOOKUP_BATCH_SIZE
from swapmill.schemas import LOG_KEY, Field, TableSpec
from swapmill.scratch import checkpoint
from swapmill.store import Store, Table

WORK_LIST = TableSpec(
    "fetch_work_list",
    (
        Field("request", "string", required=True),
        Field("lookup_id", "string", required=True),
        Field("attempts", "bigint", required=True),
        Field("last_attempt", "timestamp"),
        Field("batch_no", "bigint", required=True),
    ),
    key=("request", "lookup_id"),
    sort_by=("request", "batch_no"),
)

_ENRICHMENT_COLUMNS = (
    "price0_usd",
    "price1_usd",
    "is_contract",
    "flow_source",
    "hop_index",
    "gas_used",
)


def pool_history(store: Store, pool: str, limit: int | None = None) -> DataFrame:
    """Return the stored swaps for a hex pool address, ranked newest first in ``place``; all by default."""
    swaps = filter_by_pool(store.raw_swaps.read(), pool).drop("created_at")
    ranked = (
        number_rows(swaps, [], NEWEST_FIRST)
        if limit is None
        else top_rows(swaps, NEWEST_FIRST, limit)
    )
    non_key_columns = [name for name in swaps.columns if name not in LOG_KEY]
    return ranked.selectExpr("bigint(place) AS place", *LOG_KEY, *non_key_columns)


def transaction_legs(store: Store, tx_hash: str) -> DataFrame:
    """Return the stored swaps for a hex transaction hash, left-joined to their stored facts."""
    swaps = get_transaction_legs(store.raw_swaps.read(), tx_hash).drop("created_at")
    facts = get_transaction_legs(store.facts.read(), tx_hash).select(
        *LOG_KEY, *_ENRICHMENT_COLUMNS
    )
    return swaps.join(facts, list(LOG_KEY), "left").orderBy("log_index")


def write_work_list(
    store: Store,
    receipts: DataFrame,
    transactions: DataFrame,
    account_code: DataFrame,
    batch_size: int = LOOKUP_BATCH_SIZE,
) -> Table:
    """Overwrite the work list with the pending requests, in numbered batches with ``0x``-prefixed ids.

    Unattempted requests come first, then the least recently attempted, so repeated failures do not
    starve other requests. Bytecode is requested repeatedly because an account can acquire code later.
    """
    swaps = store.raw_swaps.read()
    missing_gas_txs = checkpoint(
        transactions_without_gas(swaps, store.gas.read()).select("tx_hash")
    )
    successful_lookups = parse_successful_lookups(receipts, transactions)

    def find_unresolved_txs(timestamp_column: str) -> DataFrame:
        return missing_gas_txs.join(
            successful_lookups.where(f"{timestamp_column} IS NOT NULL"),
            "tx_hash",
            "left_anti",
        )

    def build_requests(
        request_type: str, pending: DataFrame, fetch_history: DataFrame, key: str
    ) -> DataFrame:
        attempts = fetch_history.groupBy(key).agg(
            F.expr("count(DISTINCT fetched_at) AS attempts"),
            F.expr("max(fetched_at) AS last_attempt"),
        )
        return pending.join(attempts, key, "left").select(
            F.lit(request_type).alias("request"),
            to_prefixed_hex(to_hex(key)).alias("lookup_id"),
            F.expr("coalesce(attempts, 0) AS attempts"),
            "last_attempt",
        )

    request_dfs = [
        build_requests(
            "receipt", find_unresolved_txs("receipt_at"), receipts, "tx_hash"
        ),
        build_requests(
            "transaction",
            find_unresolved_txs("transaction_at"),
            transactions,
            "tx_hash",
        ),
        build_requests(
            "code",
            contract_candidates(swaps, store.labels.read()),
            account_code,
            "address",
        ),
    ]
    pending_requests = checkpoint(reduce(DataFrame.union, request_dfs))
    ranked = number_rows(pending_requests, ["request"], ["last_attempt", "lookup_id"])
    table = store.table(WORK_LIST)
    table.replace(
        ranked.withColumn("batch_no", F.expr(f"(place - 1) DIV {batch_size} + 1"))
    )
    return table
