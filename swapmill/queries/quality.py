"""Queries for data quality checks, reconciliation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.functions.ids import format_for_display
from swapmill.operators.conform import split_by_schema
from swapmill.operators.enrich import with_gas, with_historical_hop_index, with_prices
from swapmill.plans.export import export_facts
from swapmill.plans.validate import get_validation_details, validate_store
from swapmill.quality import audits, checks, comparisons
from swapmill.queries.common import (
    EARLIER_RUN_TIME,
    FEED_SCOPE,
    RUN_TIME,
    build_all_facts,
    build_manual_export_rows,
    build_store_after_two_runs,
    target_swaps,
)
from swapmill.schemas import LOG_KEY, SWAP_FACTS
from swapmill.sources.feed import valid_swaps
from swapmill.sources.label_file import get_accepted_labels
from swapmill.sources.tables import Dataset

SAMPLES_PER_POOL_DAY = 5


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six check results and the overall status for a store after two runs and an export."""
    data = Dataset(spark, data_dir)
    store = build_store_after_two_runs(data)
    export_facts(store.facts.read(), store.export_folder, RUN_TIME.date())
    return validate_store(store, data.pools, RUN_TIME)


def validation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detailed pool, coverage, label and hop metrics for a store after two runs."""
    data = Dataset(spark, data_dir)
    return get_validation_details(build_store_after_two_runs(data), data.pools)


def check_swap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw swaps and facts are non-empty, and compare their row counts."""
    data = Dataset(spark, data_dir)
    return checks.check_swap_counts(data.raw_swaps, target_swaps(data))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest raw swap is at most 24 hours old."""
    return checks.check_freshness(Dataset(spark, data_dir).raw_swaps, RUN_TIME)


def check_pool_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target pool has swaps and whether its latest swap is fresh."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        checks.pool_freshness(data.raw_swaps, data.pools, RUN_TIME)
    )


def check_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price and gas coverage of the facts, per day and overall."""
    data = Dataset(spark, data_dir)
    return checks.enrichment_coverage(
        with_prices(with_gas(target_swaps(data), data.gas), data.prices)
    )


def check_hop_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose stored hop indices are invalid because a leg arrived after the earlier run."""
    facts = with_historical_hop_index(
        target_swaps(Dataset(spark, data_dir)), EARLIER_RUN_TIME
    )
    return format_for_display(checks.find_invalid_hop_sequences(facts))


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swaps that differ between the chain feed and the raw swap table."""
    data = Dataset(spark, data_dir)
    feed_swaps = valid_swaps(FEED_SCOPE.select(data.pool_events))
    return format_for_display(comparisons.reconcile_swaps(feed_swaps, data.raw_swaps))


def compare_enrichment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row and column mismatches between the scheduled facts and the manual export."""
    data = Dataset(spark, data_dir)
    return comparisons.compare_enrichment(
        build_all_facts(data), build_manual_export_rows(data)
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual export rows that violate the fact table's column types or required columns."""
    _, rejected_rows = split_by_schema(
        build_manual_export_rows(Dataset(spark, data_dir)), SWAP_FACTS
    )
    return rejected_rows.select(*LOG_KEY, "reason")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label file values that conflict with the stored labels."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        comparisons.find_label_conflicts(
            data.labels, get_accepted_labels(data.label_lines)
        )
    )


def price_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a target pool's token was traded but had no price."""
    data = Dataset(spark, data_dir)
    return format_for_display(audits.find_price_gaps(target_swaps(data), data.prices))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references and implausible rows, which no constraint catches."""
    data = Dataset(spark, data_dir)
    return audits.audit_referential_integrity(
        data.raw_swaps, data.pools, data.tokens, data.gas, data.labels
    )


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and the number of swaps that arrived too late for their nightly run."""
    return audits.compute_ingest_lag(Dataset(spark, data_dir).raw_swaps)


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending receipt and bytecode lookups in batches of 100."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        audits.pending_lookups(data.raw_swaps, data.gas, data.labels)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five transactions per target pool and day for spot checks against the chain."""
    facts = target_swaps(Dataset(spark, data_dir))
    return format_for_display(audits.sample_transactions(facts, SAMPLES_PER_POOL_DAY))
