"""Queries that run a batch job in a temporary store and return its output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics.pools import summarize_pool_days
from swapmill.functions.ids import format_for_display
from swapmill.operators import gas
from swapmill.operators.labels import classify_code, code_sizes, latest_code_sizes
from swapmill.plans import corrections, intake, maintenance, rebuild, refresh, setup
from swapmill.queries.common import (
    FEED_SCOPE,
    LOOKUP_TABLES,
    RUN_TIME,
    build_all_facts,
    scratch_store,
    build_store_after_two_runs,
    read_stored_facts,
)
from swapmill.schemas import (
    ADDRESS_LABELS,
    LOG_KEY,
    POOL_EVENTS,
    RAW_SWAPS,
    SWAP_FACTS,
    TX_GAS,
)
from swapmill.sources.tables import Dataset
from swapmill.streaming.feed import index_swaps

_ONE_DAY = timedelta(days=1)


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a labels-only store on two consecutive days and return its labels."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, ADDRESS_LABELS)
    for run_time in (RUN_TIME, RUN_TIME + _ONE_DAY):
        setup.init_store(store, run_time, data.prices)
    return format_for_display(store.labels.read())


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job (prices, labels, gas, facts and export) and return the facts."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, TX_GAS, ADDRESS_LABELS)
    refresh.daily_refresh(store, data, RUN_TIME)
    return format_for_display(read_stored_facts(store))


def rebuild_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store with labels and gas, rebuild it from the feed and return its facts."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, TX_GAS, ADDRESS_LABELS)
    rebuild.rebuild_from_feed(store, data, FEED_SCOPE, RUN_TIME)
    return format_for_display(read_stored_facts(store))


def refresh_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh prices on two consecutive days and return the stored 30 days of placeholder prices."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    for run_time in (RUN_TIME - _ONE_DAY, RUN_TIME):
        refresh.refresh_base_prices(store, data.tokens, run_time)
    return format_for_display(store.prices.read())


def mark_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify senders by their bytecode and return the updated label table."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, ADDRESS_LABELS)
    refresh.mark_contracts(store, data.account_code, RUN_TIME)
    return format_for_display(store.labels.read())


def classify_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each looked-up sender by its latest bytecode, ignoring existing labels."""
    data = Dataset(spark, data_dir)
    classifications = classify_code(latest_code_sizes(code_sizes(data.account_code)))
    senders = data.raw_swaps.selectExpr("sender AS address").distinct()
    return format_for_display(classifications.join(senders, "address", "left_semi"))


def extract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gas for each transaction whose receipt and transaction lookups both succeeded."""
    data = Dataset(spark, data_dir)
    return format_for_display(gas.extract_gas(data.receipts, data.transactions))


def backfill_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing gas from the landed lookup responses and return the gas table."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS, TX_GAS)
    refresh.backfill_gas(store, data.receipts, data.transactions, RUN_TIME)
    return format_for_display(store.gas.read())


def build_swap_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from scratch: target-pool swaps with prices, labels, hop index and gas."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    store.facts.replace(build_all_facts(data))
    return format_for_display(read_stored_facts(store))


def insert_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after two insert-only runs, each timestamped by the run that inserted it."""
    return format_for_display(
        build_store_after_two_runs(Dataset(spark, data_dir)).facts.read()
    )


def repair_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections to the facts from two runs once all legs and receipts have arrived."""
    data = Dataset(spark, data_dir)
    store = build_store_after_two_runs(data)
    refresh.backfill_gas(store, data.receipts, data.transactions, RUN_TIME)
    return format_for_display(maintenance.repair_stale_facts(store, data.pools))


def heal_raw_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw swaps from the feed and return those that were inserted, updated or have an unknown pair."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, RAW_SWAPS)
    events = FEED_SCOPE.select(data.pool_events)
    return format_for_display(
        corrections.upsert_raw_swaps(store, events, data.pools, RUN_TIME)
    )


def rollback_reorged_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back reorged blocks and return every stored swap, left-joined to its fact."""
    data = Dataset(spark, data_dir)
    join_keys = list(LOG_KEY)
    store = scratch_store(data, RAW_SWAPS, *LOOKUP_TABLES)
    refresh.insert_new_facts(store, data.pools, RUN_TIME)
    canonical_logs = corrections.rollback_reorged_blocks(
        store, data.reorg_logs, data.pools, RUN_TIME
    )
    facts = store.facts.read().selectExpr(
        *join_keys,
        "amount0 AS fact_amount0",
        "amount1 AS fact_amount1",
        "price0_usd",
        "hop_index",
        "gas_used",
    )
    swaps = store.raw_swaps.read().drop("created_at")
    return format_for_display(
        swaps.join(
            canonical_logs.select(*join_keys, "block_hash"), join_keys, "left"
        ).join(facts, join_keys, "left")
    )


def backfill_new_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hooked target pools, backfill the other target pools an hour later and return the facts."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, *LOOKUP_TABLES)
    initial_pools = data.pools.where("hooks IS NOT NULL")
    index_swaps(store, data.path(POOL_EVENTS), FEED_SCOPE, initial_pools, RUN_TIME)
    refresh.insert_new_facts(store, initial_pools, RUN_TIME)
    old_hop_indices = store.facts.read().selectExpr(
        *LOG_KEY, "hop_index AS old_hop_index"
    )
    events = FEED_SCOPE.select(data.pool_events)
    backfill_time = RUN_TIME + timedelta(hours=1)
    corrections.backfill_pools(
        store, events, data.pools, backfill_time, former_pools=initial_pools
    )
    joined = store.facts.read().join(old_hop_indices, list(LOG_KEY), "left")
    return format_for_display(joined.select(*SWAP_FACTS.columns, "old_hop_index"))


def cluster_swap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw swap table into daily partitions and summarize it per day and pool."""
    store = scratch_store(Dataset(spark, data_dir), RAW_SWAPS)
    maintenance.cluster_table(store.raw_swaps)
    return format_for_display(summarize_pool_days(store.raw_swaps.read()))


def quarantine_swap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load swap events for all pools and return the quarantined events with their rejection reasons."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data)
    intake.load_swap_events(
        store, FEED_SCOPE.select(data.pool_events), data.pools, RUN_TIME
    )
    return format_for_display(store.table(intake.REJECTED_SWAPS).read())


def read_swaps_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the successful landed API responses into one row per swap, with values as strings."""
    return intake.unpack_responses(Dataset(spark, data_dir).responses).swaps


def read_labels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each line of the label file, with values for accepted lines."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        intake.validate_label_file(scratch_store(data), data.label_lines).drop("line")
    )


def import_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new addresses from the label file and return the label table."""
    data = Dataset(spark, data_dir)
    store = scratch_store(data, ADDRESS_LABELS)
    intake.import_labels(store, data.label_lines, RUN_TIME)
    return format_for_display(store.labels.read())
