"""Table maintenance: repairing stale facts, and compacting and reclustering files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.enrich import with_gas, with_hop_index
from swapmill.operators.swaps import filter_target_pools
from swapmill.quality.checks import check_hop_indices
from swapmill.schemas import LOG_KEY
from swapmill.scratch import prepare_lookup_table
from swapmill.store import Store, Table

log = logging.getLogger(__name__)


class HopSequenceError(RuntimeError):
    """Raised when a transaction's hop indices still have gaps because one of its legs has no fact yet."""


def repair_stale_facts(store: Store, pools: DataFrame) -> DataFrame:
    """Update facts whose hop index or gas is stale because of late-arriving legs or receipts.

    Only the affected date partitions are rewritten, in a single atomic write. Returns the old and
    new values of each updated fact.
    """
    key, facts_table = list(LOG_KEY), store.facts
    legs = filter_target_pools(store.raw_swaps.read(), pools).select(key)
    values_expr = "struct(hop_index, gas_used)"
    expected = with_gas(with_hop_index(legs), store.gas.read()).selectExpr(
        *key, f"{values_expr} AS new"
    )
    stored = facts_table.read().selectExpr(*key, "block_time", f"{values_expr} AS old")
    stale_facts = prepare_lookup_table(
        stored.join(expected, key).where("old IS DISTINCT FROM new")
    )

    partitions = facts_table.partitions_of(stale_facts)
    merged = facts_table.read(partitions).join(
        stale_facts.select(*key, "new"), key, "left"
    )
    column_updates = {
        name: F.expr(f"IF(new IS NULL, {name}, new.{name})")
        for name in ("hop_index", "gas_used")
    }
    facts_table.rewrite(partitions, merged.withColumns(column_updates))
    log.info("corrected facts on %d days", len(partitions))

    broken_tx_count = check_hop_indices(facts_table.read()).first()[
        "broken_transactions"
    ]
    if broken_tx_count:
        raise HopSequenceError(
            f"{broken_tx_count} transactions have legs without facts; refresh first"
        )
    change_exprs = [
        f"{version}.{name} AS {version}_{name}"
        for name in column_updates
        for version in ("old", "new")
    ]
    return stale_facts.selectExpr(*key, *change_exprs)


def cluster_table(table: Table) -> int:
    """Rewrite a table in its declared layout, compacting the small files created by appends."""
    row_count = table.replace(table.read())
    log.info("rewrote the %d rows of %s", row_count, table.spec.name)
    return row_count
