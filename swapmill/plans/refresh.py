"""The nightly refresh and its steps: prices, labels, gas, facts and the export."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill import schemas
from swapmill.functions.times import run_date
from swapmill.operators.enrich import (
    enrich_swaps,
    select_fact_swaps,
    build_facts_for_keys,
    with_hop_index,
)
from swapmill.operators.gas import extract_gas, transactions_without_gas
from swapmill.operators.labels import (
    classify_code,
    code_sizes,
    contract_candidates,
    latest_code_sizes,
    select_stalest_candidates,
    build_label_updates,
    with_current_label,
)
from swapmill.operators.prices import generate_price_history, filter_recent_prices
from swapmill.operators.swaps import filter_stored_before
from swapmill.plans.export import export_facts
from swapmill.scratch import broadcast_if_small, checkpoint_and_count
from swapmill.session import run_in_parallel
from swapmill.sources.tables import Dataset
from swapmill.store import Store
from swapmill.store.exports import Export

log = logging.getLogger(__name__)


def daily_refresh(store: Store, dataset: Dataset, run_time: datetime) -> Export:
    """Refresh prices, labels, gas and facts, then export all facts.

    ``dataset`` provides the pool list and any landed lookups. Without a price feed, prices fall
    back to its token list. Any failed step raises, so stale facts are never exported.
    """
    feed = dataset.optional(schemas.TOKEN_PRICES)
    if feed is None:
        refresh_prices = partial(refresh_base_prices, store, dataset.tokens, run_time)
    else:
        refresh_prices = partial(refresh_feed_prices, store, feed, run_time)
    receipts = dataset.optional(schemas.RECEIPTS)
    transactions = dataset.optional(schemas.TXS)
    # Safe to run in parallel: none of these steps reads a table that another one writes.
    run_in_parallel(
        store.spark,
        refresh_prices,
        partial(
            mark_contracts, store, dataset.optional(schemas.ACCOUNT_CODE), run_time
        ),
        partial(backfill_gas, store, receipts, transactions, run_time),
    )
    insert_new_facts(store, dataset.pools, run_time)
    return export_facts(store.facts.read(), store.export_folder, run_date(run_time))


def refresh_feed_prices(store: Store, feed: DataFrame, run_time: datetime) -> int:
    """Overwrite the stored prices with the last 30 days of the feed."""
    row_count = store.prices.replace(filter_recent_prices(feed, run_date(run_time)))
    log.info("stored %d prices from the feed", row_count)
    return row_count


def refresh_base_prices(store: Store, tokens: DataFrame, run_time: datetime) -> int:
    """Overwrite the stored prices with 30 days of placeholders derived from each token's base price."""
    price_history = generate_price_history(tokens, run_date(run_time))
    row_count = store.prices.replace(
        price_history.withColumn("created_at", F.lit(run_time))
    )
    log.info("stored %d prices from base prices", row_count)
    return row_count


def mark_contracts(
    store: Store,
    lookups: DataFrame | None,
    run_time: datetime,
    limit: int | None = None,
) -> None:
    """Classify and label senders not yet marked as contracts, using the bytecode in ``lookups``.

    ``limit`` caps the number of candidates per run, counting only those with a lookup result. The
    stalest are processed first, so repeated runs eventually cover all of them.
    """
    if lookups is None:
        log.warning("there are no bytecode lookups, so the labels stay as they are")
        return
    labels = store.labels.read()
    candidates = contract_candidates(store.raw_swaps.read(), labels)
    classifications = classify_code(latest_code_sizes(code_sizes(lookups)))
    if limit is not None:
        classified_candidates = candidates.join(classifications, "address", "left_semi")
        candidates = select_stalest_candidates(
            classified_candidates, labels, run_time, limit
        )
    store.labels.upsert(
        build_label_updates(
            with_current_label(candidates, labels), classifications, run_time
        )
    )


def backfill_gas(
    store: Store,
    receipts: DataFrame | None,
    transactions: DataFrame | None,
    run_time: datetime,
    limit: int | None = None,
) -> int:
    """Backfill missing gas for swap transactions whose receipt and transaction lookups both succeeded.

    ``limit`` caps the number of transactions per run; repeated runs eventually cover all of them.
    """
    if receipts is None or transactions is None:
        log.warning(
            "there are no receipt or no transaction lookups, so no gas is added"
        )
        return 0
    missing_gas_txs = transactions_without_gas(store.raw_swaps.read(), store.gas.read())
    new_gas = extract_gas(receipts, transactions).join(
        missing_gas_txs, "tx_hash", "left_semi"
    )
    if limit is not None:
        new_gas = new_gas.orderBy("tx_hash").limit(limit)
    inserted_count = store.gas.append(new_gas.withColumn("created_at", F.lit(run_time)))
    log.info("added the gas of %d transactions", inserted_count)
    return inserted_count


def insert_new_facts(
    store: Store, pools: DataFrame, run_time: datetime, as_it_stood: bool = False
) -> int:
    """Insert a fact for every target-pool swap without one, regardless of age. Stored facts never change.

    Historical data is compared by key only. Full rows are read only for transactions that have a
    new leg. With ``as_it_stood``, only swaps and gas stored before ``run_time`` are read, which
    reproduces the run as of that time.
    """
    swaps = store.raw_swaps.read()
    gas = store.gas.read()
    if as_it_stood:
        swaps = filter_stored_before(swaps, run_time)
        gas = filter_stored_before(gas, run_time)
    swaps = select_fact_swaps(swaps, pools)
    lookup_tables = (gas, store.prices.read(), store.labels.read())
    if store.facts.has_files():
        key = list(schemas.LOG_KEY)
        new_keys = swaps.select(*key, "trader").join(
            store.facts.read(), key, "left_anti"
        )
        new_keys, new_key_count = checkpoint_and_count(new_keys)
        if not new_key_count:
            return 0
        facts = build_facts_for_keys(
            broadcast_if_small(new_keys, new_key_count), swaps, *lookup_tables
        )
    else:
        facts = enrich_swaps(with_hop_index(swaps), *lookup_tables)
    inserted_count = store.facts.append(facts.withColumn("created_at", F.lit(run_time)))
    log.info("added %d facts", inserted_count)
    return inserted_count
