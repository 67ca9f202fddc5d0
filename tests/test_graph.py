"""Compare graph operators with brute-force reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from swapmill import scratch
from swapmill.operators import graph
from swapmill.operators.page_rank import page_rank
from swapmill.queries.networks import token_flow_rank
from tests.compare import run_sql
from tests.rows import collect_tuples


def make_edges_df(spark, edges, *extra_columns):
    return spark.createDataFrame(
        pa.table(list(zip(*edges)), ["src", "dst", *extra_columns])
    )


def make_sources_df(spark, *sources):
    return spark.createDataFrame(pa.table({"source": sources}))


def solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transitions[nodes.index(src), nodes.index(dst)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    coefficients = np.eye(len(nodes)) - 0.85 * transitions.T
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_converges_quickly_on_chain_and_star(spark, monkeypatch):
    write_calls = []

    def spy_write_and_count(edges_df):
        write_calls.append(edges_df)
        return scratch.write_and_count(edges_df)

    monkeypatch.setattr(graph, "write_and_count", spy_write_and_count)
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1300)]
    nodes_by_component = {}
    for node, component in collect_tuples(
        graph.connected_components(make_edges_df(spark, chain + star))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(501)),
        list(range(1000, 1300)),
    ]
    assert len(write_calls) <= 12


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark):
    edges_df = graph.symmetrize_edges(
        make_edges_df(spark, [(9, 2), (2, 3), (3, 4), (4, 1), (3, 5), (7, 8)])
    )
    nearest_df = graph.nearest_sources(edges_df, make_sources_df(spark, 9, 1))
    assert collect_tuples(nearest_df) == [
        (1, 1, 0),
        (2, 9, 1),
        (3, 1, 2),
        (4, 1, 1),
        (5, 1, 3),
        (9, 9, 0),
    ]


def test_shortest_paths_handles_zero_cost_edges_and_cycles(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(14), rng.randrange(14), rng.choice([0, 1, 9])) for _ in range(35)
    ]
    best_paths = {(source, source): (0, 0) for source in (0, 1)}
    for _ in edges:
        for (source, node), (cost, hops) in list(best_paths.items()):
            for dst, edge_cost in (edge[1:] for edge in edges if edge[0] == node):
                candidate = (cost + edge_cost, hops + 1)
                best_paths[source, dst] = min(
                    best_paths.get((source, dst), candidate), candidate
                )
    paths_df = graph.shortest_paths(
        make_edges_df(spark, edges, "cost"), make_sources_df(spark, 0, 1, 1)
    )
    assert collect_tuples(paths_df) == sorted(
        key + path for key, path in best_paths.items()
    )


def test_page_rank_converges_on_long_cycle_with_shuffle_joins(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    pairs = [(node, (node + 1) % 20) for node in range(20)] + [
        (3, 30),
        (31, 31),
        (31, 1),
        (32, 2),
    ]
    edges = [(bytes([src]), bytes([dst]), 1 + src + 3 * dst) for src, dst in pairs]
    ranks_df = page_rank(make_edges_df(spark, edges, "weight"), tolerance=1e-8)
    assert dict(collect_tuples(ranks_df, "node", "score")) == pytest.approx(
        solve_page_rank(edges), rel=1e-6
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_token_page_rank_matches_exact_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT if(amount0 > 0, token0, token1), if(amount0 > 0, token1, token0), 1
             FROM raw_swaps WHERE sign(amount0) * sign(amount1) < 0"""
    edges = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    src_tokens, dst_tokens, _ = zip(*edges)
    assert collect_tuples(token_flow_rank(spark, data_dir)) == [
        (
            token.hex(),
            dst_tokens.count(token),
            src_tokens.count(token),
            pytest.approx(score, rel=1e-10),
        )
        for token, score in solve_page_rank(edges).items()
    ]
