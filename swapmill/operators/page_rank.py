"""Weighted PageRank using iterative joins and aggregations.

Plain power iteration needs over a hundred iterations to converge. To accelerate it, each batch of
iterations is followed by reduced rank extrapolation, which uses one small aggregation to find the
linear combination of the iterates with the smallest residual. The extrapolated result is discarded
unless it improves on the last iterate.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.scratch import broadcast_if_small, write_and_count

DAMPING = 0.85
TOLERANCE = 1e-13
PASSES_PER_CHECKPOINT = 8

# Each node's mass (unnormalized score) before and after each iteration, and each iteration's residual.
_MASS_COLUMNS = [f"mass{i}" for i in range(PASSES_PER_CHECKPOINT + 1)]
_RESIDUAL_EXPRS = [
    f"({after} - {before})" for before, after in zip(_MASS_COLUMNS, _MASS_COLUMNS[1:])
]


def page_rank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and ``score``. Scores sum to 1.

    ``edges`` has one row per ``src`` and ``dst`` with a positive ``weight``. In each iteration,
    every node receives a base mass of 1 and propagates a ``damping`` fraction of its current mass.
    Normalizing at the end is equivalent to redistributing the score of dangling nodes across all
    nodes. Iteration stops when the residual is at most ``tolerance`` times the total mass, or when
    it stops decreasing because only rounding error remains.
    """
    edges, edge_count = write_and_count(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, 0L, weight, dst, weight, 0L) AS (node, into, out)"
    )
    nodes, node_count = write_and_count(
        endpoints.groupBy("node").agg(
            F.expr("sum(into) AS weight_in"), F.expr("sum(out) AS weight_out")
        )
    )
    normalized_edges = edges.join(
        nodes.withColumnRenamed("node", "src"), "src"
    ).selectExpr("src", "dst", f"weight / weight_out * {damping}D AS share")
    # A self-loop with a null share carries each node's previous masses through the aggregation.
    transitions, _ = write_and_count(
        normalized_edges.union(nodes.selectExpr("node", "node", "NULL"))
    )
    transitions = broadcast_if_small(transitions, edge_count + node_count)

    masses = nodes.selectExpr("node", "1D AS mass0")
    prev_residual = float("inf")
    while True:
        iterates, _ = write_and_count(_run_power_iterations(masses, transitions))
        mass, residual, total_mass = _extrapolate_masses(iterates)
        masses = iterates.select("node", mass.alias("mass0"))
        if residual <= tolerance * total_mass or residual >= prev_residual:
            break
        prev_residual = residual
    scores = masses.select(
        "node", F.try_divide("mass0", F.lit(total_mass)).alias("score")
    )
    return scores.join(nodes, "node").select("node", "weight_in", "weight_out", "score")


def _run_power_iterations(masses: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run a batch of power iterations from ``mass0``, adding one mass column per iteration."""
    for iteration, mass_col in enumerate(_MASS_COLUMNS[1:], start=1):
        contributions = masses.withColumnRenamed("node", "src").join(transitions, "src")
        masses = contributions.groupBy(F.expr("dst AS node")).agg(
            *[
                F.expr(f"sum(IF(share IS NULL, {prev_col}, 0)) AS {prev_col}")
                for prev_col in _MASS_COLUMNS[:iteration]
            ],
            F.expr(
                f"1 + coalesce(sum(share * {_MASS_COLUMNS[iteration - 1]}), 0) AS {mass_col}"
            ),
        )
    return masses


def _extrapolate_masses(iterates: DataFrame) -> tuple[Column, float, float]:
    """Return the starting mass for the next batch, a bound on its L1 residual, and the total mass."""
    pairs = list(combinations_with_replacement(range(len(_RESIDUAL_EXPRS)), 2))
    dot_products = iterates.selectExpr(
        *[f"sum({_RESIDUAL_EXPRS[i]} * {_RESIDUAL_EXPRS[j]})" for i, j in pairs]
    ).first()
    gram_matrix = np.zeros((len(_RESIDUAL_EXPRS),) * 2)
    for (i, j), value in zip(pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0
    # Solve for the weights that minimize the squared residual once normalized to sum to 1.
    # A small ridge term keeps the solution finite.
    ridge = np.diag(gram_matrix.diagonal() * 1e-14 + 1e-100)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))

    def combine_terms(terms: list[str], coeffs: list[float]) -> str:
        return " + ".join(
            [
                terms[-1],
                *(f"{w!r}D * ({t} - {terms[-1]})" for w, t in zip(coeffs, terms)),
            ]
        )

    baseline = []
    optimal = (weights / weights.sum()).tolist()
    candidates = [
        (combine_terms(_MASS_COLUMNS[1:], w), combine_terms(_RESIDUAL_EXPRS, w))
        for w in (baseline, optimal)
    ]
    metric_exprs = [
        f"array(sum(abs({residual})), sum({mass}))" for mass, residual in candidates
    ]
    results = zip(iterates.selectExpr(*metric_exprs).first(), candidates)
    (residual, total_mass), (mass, _) = min(
        results, key=lambda result: result[0][0] or 0
    )
    return F.expr(mass), residual or 0.0, total_mass or 0.0
