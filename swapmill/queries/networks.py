"""Queries for address clustering and token graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapmill.analytics import networks
from swapmill.analytics.traders import group_contracts_by_bytecode
from swapmill.functions.ids import format_for_display
from swapmill.queries.common import FEED_SCOPE
from swapmill.sources.feed import get_known_pools
from swapmill.sources.tables import Dataset


def contract_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts with identical bytecode, so that one label can apply to the whole group."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        group_contracts_by_bytecode(data.account_code, data.raw_swaps, data.labels)
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster signers and their private contracts into operators using connected components."""
    data = Dataset(spark, data_dir)
    return format_for_display(networks.cluster_addresses(data.raw_swaps, data.labels))


def spread_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest labels for unlabelled addresses from the nearest labelled address in the same cluster."""
    data = Dataset(spark, data_dir)
    return format_for_display(networks.propagate_labels(data.raw_swaps, data.labels))


def token_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tokens by their PageRank in the trade flow graph."""
    return format_for_display(
        networks.compute_token_pagerank(Dataset(spark, data_dir).raw_swaps)
    )


def cheapest_token_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest total pool fee to reach each token from the target pools' tokens."""
    data = Dataset(spark, data_dir)
    pools = get_known_pools(data.pools, FEED_SCOPE.select(data.pool_events))
    source_tokens = data.pools.where("is_target").selectExpr(
        "explode(array(token0, token1)) AS source"
    )
    return format_for_display(networks.find_cheapest_routes(pools, source_tokens))
