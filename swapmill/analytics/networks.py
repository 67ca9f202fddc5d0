"""Graph analytics on the sender-signer address graph and the token-pair graph derived from swaps."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.graph import (
    symmetrize_edges,
    connected_components,
    nearest_sources,
    shortest_paths,
)
from swapmill.operators.labels import named_addresses
from swapmill.operators.page_rank import page_rank
from swapmill.operators.prices import daily_pair_volumes
from swapmill.operators.ranking import top_per_group
from swapmill.operators.swaps import filter_two_sided, with_daily_price, with_decimals
from swapmill.schemas import AGGREGATOR
from swapmill.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    prepare_lookup_table,
)

# A sender used by more signers than this is treated as a public service rather than a private one.
MAX_PRIVATE_SIGNERS = 10


def build_private_sender_edges(swaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Build edges from each private sender (``src``) to every other signer that used it (``dst``).

    At most ``MAX_PRIVATE_SIGNERS + 1`` signers are collected per sender, which is enough to detect a public one.
    """
    aggregators = labels.where(f"flow_source = '{AGGREGATOR}'").selectExpr(
        "address AS src"
    )
    edges = (
        swaps.selectExpr("sender AS src", "origin AS dst")
        .where("dst IS NOT NULL")
        .distinct()
    )
    private_senders = (
        top_per_group(edges, ["src"], ["dst"], MAX_PRIVATE_SIGNERS + 1)
        .groupBy("src")
        .agg(F.expr("collect_list(dst) AS signers"))
        .where(f"size(signers) <= {MAX_PRIVATE_SIGNERS}")
        .join(aggregators, "src", "left_anti")
    )
    return private_senders.selectExpr("src", "explode(signers) AS dst").where(
        "src <> dst"
    )


def cluster_addresses(swaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Cluster linked addresses by operator, returning each with its cluster's smallest address and size."""
    components = connected_components(
        checkpoint(build_private_sender_edges(swaps, labels))
    )
    clusters = components.groupBy("component").agg(
        F.expr("min(node) AS cluster_address"), F.expr("count(*) AS cluster_size")
    )
    return components.join(prepare_lookup_table(clusters), "component").selectExpr(
        "node AS address", "cluster_address", "cluster_size"
    )


def propagate_labels(swaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Suggest a label for each unlabeled address from the nearest labeled address connected to it."""
    edges = checkpoint(symmetrize_edges(build_private_sender_edges(swaps, labels)))
    source_labels = named_addresses(labels).withColumnRenamed("address", "source")
    sources = source_labels.join(
        edges.selectExpr("src AS source"), "source", "left_semi"
    )
    nearest = nearest_sources(edges, sources).where("hops > 0")
    return nearest.join(source_labels, "source").selectExpr(
        "node AS address",
        "source AS source_address",
        "hops AS distance",
        "label AS suggested_label",
    )


def compute_token_pagerank(swaps: DataFrame) -> DataFrame:
    """Compute token PageRank, treating each swap as an edge from its input token to its output token."""
    edges = (
        filter_two_sided(swaps)
        .groupBy(
            F.expr("IF(amount0 > 0, token0, token1) AS src"),
            F.expr("IF(amount0 > 0, token1, token0) AS dst"),
        )
        .agg(F.expr("count(*) AS weight"))
    )
    return page_rank(edges).toDF("token_address", "swaps_in", "swaps_out", "score")


def propagate_prices(
    swaps: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Derive the USD price per base unit of every token connected to a priced token by that day's swaps.

    Runs a breadth-first search over all days at once. Tokens with a feed price have ``depth`` 0, and
    each iteration prices the tokens swapped against those priced in the previous iteration.
    """
    pair_volumes, pair_count = checkpoint_and_count(daily_pair_volumes(swaps))
    token_day_keys = ["block_date", "token_address"]
    traded_tokens = with_decimals(
        pair_volumes.select(token_day_keys).distinct(),
        tokens,
        "token_address",
        "decimals",
    )
    priced_tokens, frontier_size = checkpoint_and_count(
        with_daily_price(traded_tokens, prices, "token_address", "price_usd")
        .where("price_usd > 0 AND decimals IS NOT NULL")
        .selectExpr(
            *token_day_keys,
            "0 AS depth",
            "try_divide(price_usd, pow(10, decimals)) AS unit_price_usd",
        )
    )
    pair_volumes = broadcast_if_small(pair_volumes, pair_count)
    for depth in count(1):
        if not frontier_size:
            break
        candidates = (
            priced_tokens.where(f"depth = {depth - 1}")
            .join(pair_volumes, token_day_keys)
            .selectExpr(
                "block_date",
                "other_token AS token_address",
                f"{depth} AS depth",
                "amount * unit_price_usd AS value",
                "other_amount AS units",
            )
        )
        updated_prices = (
            priced_tokens.unionByName(candidates, allowMissingColumns=True)
            .groupBy(token_day_keys)
            .agg(
                F.expr("min(depth) AS depth"),
                F.expr(
                    "coalesce(max(unit_price_usd), sum(value) / sum(units)) AS unit_price_usd"
                ),
            )
        )
        priced_tokens, frontier_size = checkpoint_and_count(
            updated_prices, f"depth = {depth}"
        )
    return priced_tokens.withColumnRenamed("block_date", "price_date")


def find_cheapest_routes(pools: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the lowest-fee route from each ``source`` token to every reachable token, breaking ties by fewest hops."""
    pool_fees = pools.where("fee_bps >= 0").selectExpr(
        "token0 AS src", "token1 AS dst", "fee_bps"
    )
    edges = (
        symmetrize_edges(pool_fees)
        .groupBy("src", "dst")
        .agg(F.expr("min(fee_bps) AS cost"))
    )
    return (
        shortest_paths(edges, sources)
        .where("node <> source")
        .selectExpr(
            "source AS source_token",
            "node AS token_address",
            "cost AS total_fee_bps",
            "hops",
        )
    )
