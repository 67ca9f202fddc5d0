"""Jobs that correct historical data: upserting swaps, rolling back reorgs and backfilling target pools.

Each job resyncs facts with swaps for the affected transactions only. Pending work is derived from
the stored tables, so every job is idempotent and safe to restart.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.enrich import (
    enrich_swap_subset,
    select_fact_swaps,
    with_hop_index,
)
from swapmill.operators.ranking import top_per_group
from swapmill.plans.intake import load_swap_events
from swapmill.quality.comparisons import reconcile_swaps
from swapmill.schemas import CREATED_AT, FACT_COLUMNS, LOG_KEY, RAW_SWAPS
from swapmill.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    prepare_lookup_table,
)
from swapmill.sources.feed import valid_swaps
from swapmill.store import BatchId, Store, Table

log = logging.getLogger(__name__)

_KEY_COLUMNS = list(LOG_KEY)

# The swap columns without the ingestion timestamp, and the columns that swaps share with facts.
_SWAP_COLUMNS = [name for name in RAW_SWAPS.columns if name != CREATED_AT.name]
_SHARED_FACT_COLUMNS = [
    name for name in FACT_COLUMNS if name in (*_SWAP_COLUMNS, "trader")
]


def upsert_raw_swaps(
    store: Store, events: DataFrame, pools: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the feed's swaps that are missing from the store or differ from the stored row.

    Returns those swaps with an ``outcome`` column: 'added', 'corrected', or 'unknown_pair' if the swap
    cannot be stored because neither the pool list nor the stored row provides its tokens. Nothing is
    deleted. Transactions that have no facts yet get them from the nightly run.
    """
    feed_swaps = checkpoint(valid_swaps(events))
    stored_swaps = store.raw_swaps.read()
    mismatches = prepare_lookup_table(
        reconcile_swaps(feed_swaps, stored_swaps).selectExpr(
            *_KEY_COLUMNS, "problem = 'different' AS known"
        )
    )
    join_keys = [*_KEY_COLUMNS, "pool_address"]
    pair_expr = "struct(token0, token1)"
    stored_pairs = stored_swaps.join(mismatches, _KEY_COLUMNS, "left_semi").selectExpr(
        *join_keys, f"{pair_expr} AS stored"
    )
    outcome_expr = "CASE WHEN token0 IS NULL THEN 'unknown_pair' WHEN known THEN 'corrected' ELSE 'added' END"
    report, unknown_pair_count = checkpoint_and_count(
        feed_swaps.join(mismatches, _KEY_COLUMNS)
        .join(
            pools.selectExpr("pool_address", f"{pair_expr} AS listed"),
            "pool_address",
            "left",
        )
        .join(stored_pairs, join_keys, "left")
        .withColumn("pair", F.coalesce("listed", "stored"))
        .select("*", "pair.*")
        .selectExpr(*_SWAP_COLUMNS, f"{outcome_expr} AS outcome"),
        "token0 IS NULL",
    )
    if unknown_pair_count:
        log.warning(
            "%d swaps cannot be healed, as their pools are not listed",
            unknown_pair_count,
        )
    upserts = report.where("token0 IS NOT NULL")
    _replace_swaps(store, pools, upserts, upserts, run_time, only_with_facts=True)
    return report


def rollback_reorged_blocks(
    store: Store, deliveries: DataFrame, pools: DataFrame, run_time: datetime
) -> DataFrame:
    """Replace the swaps and facts at every height in ``deliveries`` with those of the canonical block.

    Returns the canonical swaps with their ``block_hash``. A height may have no canonical block.
    """
    canonical_swaps = checkpoint(select_canonical_swaps(deliveries))
    stored_swaps = store.raw_swaps.read().select(_SWAP_COLUMNS)
    block_numbers = prepare_lookup_table(deliveries.select("block_number").distinct())
    affected_swaps = checkpoint(
        stored_swaps.join(block_numbers, "block_number", "left_semi")
        .unionByName(
            stored_swaps.join(
                prepare_lookup_table(canonical_swaps.select(_KEY_COLUMNS)),
                _KEY_COLUMNS,
                "left_semi",
            )
        )
        .select(_SWAP_COLUMNS)
    )
    expected_swaps = canonical_swaps.select(_SWAP_COLUMNS)
    _replace_swaps(
        store,
        pools,
        affected_swaps.subtract(expected_swaps),
        checkpoint(expected_swaps.subtract(affected_swaps)),
        run_time,
    )
    return canonical_swaps


def select_canonical_swaps(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated swaps of the latest delivered, non-removed block at each height."""
    block_key = ["block_number", "block_hash"]
    blocks = deliveries.groupBy(block_key).agg(
        F.expr("max(struct(delivery_id, removed)) AS last")
    )
    active_by_height = blocks.where("NOT last.removed").groupBy("block_number")
    canonical_blocks = prepare_lookup_table(
        active_by_height.agg(
            F.expr("max_by(block_hash, last.delivery_id) AS block_hash")
        )
    )
    canonical_logs = deliveries.where("NOT removed").join(
        canonical_blocks, block_key, "left_semi"
    )
    return top_per_group(canonical_logs, _KEY_COLUMNS, ["-delivery_id"], 1).select(
        *_SWAP_COLUMNS, "block_hash"
    )


def backfill_pools(
    store: Store,
    events: DataFrame,
    pools: DataFrame,
    run_time: datetime,
    former_pools: DataFrame | None = None,
) -> None:
    """Backfill swaps and facts for new target pools by reprocessing previously read ``events``.

    If ``former_pools`` is given, events of pools that were already targets are not parsed again.
    """
    target_pools = pools.where("is_target")
    if former_pools is not None:
        target_pools = target_pools.join(
            former_pools.where("is_target"), "pool_address", "left_anti"
        )
    load_swap_events(
        store, events.join(target_pools, "pool_address", "left_semi"), pools, run_time
    )
    swaps = store.raw_swaps.read()
    new_legs = select_fact_swaps(swaps, target_pools).join(
        store.facts.read(), _KEY_COLUMNS, "left_anti"
    )
    sync_facts(store, swaps, pools, new_legs, run_time)


def sync_facts(
    store: Store,
    swaps: DataFrame,
    pools: DataFrame,
    affected_txs: DataFrame,
    run_time: datetime,
    batch: BatchId | None = None,
) -> None:
    """Sync the facts of each ``tx_hash`` in ``affected_txs`` with its target-pool ``swaps`` in one write.

    If a swap is unchanged, only its fact's hop index is updated, which preserves prices that are no
    longer in the store. New or changed swaps are enriched from scratch, and orphaned facts are deleted.
    """
    tx_hashes = prepare_lookup_table(affected_txs.select("tx_hash").distinct())
    legs = checkpoint(
        select_fact_swaps(swaps, pools).join(tx_hashes, "tx_hash", "left_semi")
    )
    legs = with_hop_index(legs).select(*_SHARED_FACT_COLUMNS, "hop_index")
    existing_facts = checkpoint(
        store.facts.read().join(tx_hashes, "tx_hash", "left_semi")
    )
    stale_facts = existing_facts.join(legs, legs.columns, "left_anti")
    reindexed_facts = stale_facts.drop("hop_index").join(legs, _SHARED_FACT_COLUMNS)
    new_legs, new_leg_count = checkpoint_and_count(
        legs.join(existing_facts, _SHARED_FACT_COLUMNS, "left_anti")
    )
    lookup_keys = broadcast_if_small(
        new_legs.select("tx_hash", "trader"), new_leg_count
    )
    enriched = enrich_swap_subset(
        new_legs,
        lookup_keys,
        store.gas.read(),
        store.prices.read(),
        store.labels.read(),
    )
    new_facts = reindexed_facts.unionByName(
        enriched.withColumn("created_at", F.lit(run_time))
    )
    _replace_rows(
        store.facts,
        prepare_lookup_table(stale_facts.select(_KEY_COLUMNS)),
        new_facts,
        batch,
    )


def _replace_swaps(
    store: Store,
    pools: DataFrame,
    deletes: DataFrame,
    upserts: DataFrame,
    run_time: datetime,
    only_with_facts: bool = False,
) -> None:
    """Delete the stored swaps whose keys are in ``deletes``, then upsert ``upserts`` by key.

    Facts are written first, so an interrupted run can still derive all pending work from the swaps.
    """
    keys, key_count = checkpoint_and_count(
        deletes.select(_KEY_COLUMNS).union(upserts.select(_KEY_COLUMNS)).distinct()
    )
    if not key_count:
        return
    keys = broadcast_if_small(keys, key_count)
    upserts = upserts.select(*_SWAP_COLUMNS, F.lit(run_time).alias("created_at"))
    affected_txs = (
        store.facts.read().join(keys, "tx_hash", "left_semi")
        if only_with_facts
        else keys
    )
    if store.facts.has_files() or not only_with_facts:
        swaps = (
            store.raw_swaps.read()
            .join(keys, _KEY_COLUMNS, "left_anti")
            .unionByName(upserts)
        )
        sync_facts(store, swaps, pools, affected_txs, run_time)
    _replace_rows(store.raw_swaps, keys, upserts)
    log.info("added, changed or withdrew %d swaps", key_count)


def _replace_rows(
    table: Table, keys: DataFrame, new_rows: DataFrame, batch: BatchId | None = None
) -> None:
    """Delete ``keys`` and insert ``new_rows``, rewriting only the partitions that contain those keys."""
    partitions = table.partitions_of(table.read().join(keys, _KEY_COLUMNS, "left_semi"))
    table.rewrite(
        partitions,
        table.read(partitions)
        .join(keys, _KEY_COLUMNS, "left_anti")
        .unionByName(new_rows),
        batch,
    )
