"""Build facts by enriching raw swaps with hop indexes, gas, daily prices and trader labels.

Each lookup is a left join on a unique key, so no swap is dropped or duplicated. There are no
broadcast hints: Spark broadcasts a table if its files are small, and otherwise shuffles it and
splits the skewed partitions of high-volume routers and tokens.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.ordered import Ordering
from swapmill.operators.ranking import top_rows
from swapmill.operators.swaps import (
    NEWEST_FIRST,
    transaction_ordering,
    filter_target_pools,
    with_daily_price,
)
from swapmill.schemas import FACT_COLUMNS, LOG_KEY, OTHER
from swapmill.scratch import prepare_lookup_table

# Default values for unlabelled traders.
LABEL_DEFAULTS = {"is_contract": False, "flow_source": OTHER}


def select_fact_swaps(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Select swaps in target pools. ``trader`` is the direct caller, not the signer."""
    return filter_target_pools(swaps, pools).withColumnRenamed("sender", "trader")


def with_hop_index(
    swaps: DataFrame, output_col: str = "hop_index", transaction: str = "tx_hash"
) -> DataFrame:
    """Number each transaction's swaps from 1 in ``log_index`` order."""
    return Ordering.by_position(swaps, [transaction], ["log_index"]).number(
        swaps, output_col
    )


def find_new_hops(swaps: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Return the swaps that are not in ``existing_facts``, deduplicated and with a ``hop_index``.

    Existing legs count towards the index. Sorting their keys together with the incoming swaps lets
    a single shuffle both drop the existing swaps and number the new ones.
    """
    legs = swaps.withColumn("is_new", F.lit(True)).unionByName(
        existing_facts.selectExpr(*LOG_KEY, "false AS is_new"), allowMissingColumns=True
    )
    tx_ordering = Ordering.by_position(legs, ["tx_hash"], ["log_index", "is_new"])
    lagged = tx_ordering.previous(legs, log_before="log_index")
    deduplicated = lagged.where("log_index IS DISTINCT FROM log_before")
    return (
        tx_ordering.number(deduplicated, "hop_index")
        .where("is_new")
        .drop("is_new", "log_before")
    )


def with_historical_hop_index(
    swaps: DataFrame, previous_run_time: datetime
) -> DataFrame:
    """Add the ``hop_index`` each fact would have after a run at ``previous_run_time`` and one now.

    The previous run numbered only the legs stored by that time, and its facts are not updated.
    """
    flagged = swaps.withColumn(
        "early", F.coalesce(F.col("created_at") < previous_run_time, F.lit(False))
    )
    running_counts = transaction_ordering(swaps).running_sum(
        flagged, among_early="int(early)", among_all="1"
    )
    hop_index = F.expr("int(IF(early, among_early, among_all))")
    return running_counts.withColumn("hop_index", hop_index).drop(
        "early", "among_early", "among_all"
    )


def with_gas(swaps: DataFrame, gas: DataFrame) -> DataFrame:
    """Add the transaction's total ``gas_used`` to each of its swaps; null if unknown."""
    return swaps.join(gas.select("tx_hash", "gas_used"), "tx_hash", "left")


def with_prices(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price0_usd`` and ``price1_usd`` as of the swap date; 0 if unknown."""
    priced = with_daily_price(swaps, prices, "token0", "price0_usd")
    priced = with_daily_price(priced, prices, "token1", "price1_usd")
    return priced.fillna(0, ["price0_usd", "price1_usd"])


def with_labels(
    swaps: DataFrame, labels: DataFrame, address_col: str = "trader"
) -> DataFrame:
    """Add ``is_contract`` and ``flow_source`` by joining ``labels`` on ``address_col``."""
    label_lookup = labels.selectExpr(
        f"address AS {address_col}", "is_contract", "flow_source"
    )
    return swaps.join(label_lookup, address_col, "left").fillna(LABEL_DEFAULTS)


def enrich_swaps(
    hops: DataFrame, gas: DataFrame, prices: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the 15 fact columns from swaps that already have ``trader`` and ``hop_index``.

    Gas is joined first because computing the hop index already partitioned the swaps by transaction.
    """
    return with_labels(with_prices(with_gas(hops, gas), prices), labels).selectExpr(
        *FACT_COLUMNS
    )


def enrich_swap_subset(
    hops: DataFrame,
    keys_df: DataFrame,
    gas: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Apply ``enrich_swaps`` to a small set of swaps.

    The lookup table ``keys_df`` must contain every ``tx_hash`` and ``trader`` in ``hops``. Gas and
    labels are semi-joined to it first, so neither table is shuffled in full.
    """
    labels = labels.join(
        keys_df.selectExpr("trader AS address"), "address", "left_semi"
    )
    return enrich_swaps(hops, gas.join(keys_df, "tx_hash", "left_semi"), prices, labels)


def build_facts_for_keys(
    keys_df: DataFrame,
    swaps: DataFrame,
    gas: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build facts for the ``swaps`` whose key and ``trader`` are in the lookup table ``keys_df``.

    Only the matching transactions are numbered, so the large tables are scanned but never shuffled.
    """
    legs = transaction_ordering(swaps).number(
        swaps.join(keys_df, "tx_hash", "left_semi"), "hop_index"
    )
    return enrich_swap_subset(
        legs.join(keys_df, list(LOG_KEY), "left_semi"), keys_df, gas, prices, labels
    )


def build_facts(
    swaps: DataFrame,
    pools: DataFrame,
    gas: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build one fact per swap in a target pool. Legs in other pools do not count as hops."""
    return enrich_swaps(
        with_hop_index(select_fact_swaps(swaps, pools)), gas, prices, labels
    )


def build_latest_facts(
    swaps: DataFrame, gas: DataFrame, prices: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Build facts for the latest ``limit`` swaps, with their recency rank in ``place``."""
    latest_keys = prepare_lookup_table(
        top_rows(swaps.select("block_time", *LOG_KEY, "trader"), NEWEST_FIRST, limit)
    )
    facts = build_facts_for_keys(latest_keys, swaps, gas, prices, labels)
    return facts.join(latest_keys.select("place", *LOG_KEY), list(LOG_KEY)).selectExpr(
        "place", *FACT_COLUMNS
    )
