"""Weighted PageRank.

Scores are proportional to the expected `visits` of random walks that start once at every node and
terminate instead of teleporting, so dangling nodes need no special handling. Each step propagates
the residual mass (`pending`). After each pass of steps, reduced rank extrapolation (Eddy 1979)
estimates the contribution of all remaining steps, which avoids running most of them. Only global
aggregates are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spokework.operators.graph import STEPS_PER_PASS, Network
from spokework.storage.scratch import checkpoint

# Each node's residual before a pass and after each of its steps.
_RESIDUAL_COLUMNS = [f"pending_{step}" for step in range(STEPS_PER_PASS + 1)]
_LAST_STEP_WEIGHTS = np.eye(len(_RESIDUAL_COLUMNS))[-1]


@dataclass(frozen=True)
class _PageRankState:
    """Per-node visits and residuals, with the total visits and total absolute residual."""

    state: DataFrame
    visits: float
    pending: float


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a `score` per `node` from (`source`, `target`, `weight`), within L1 `tolerance`."""
    if not 0 <= damping < 1:
        raise ValueError("damping is at least 0 and below 1")
    transition_prob = (
        damping * col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    )
    network = Network.of(edges.withColumn("share", transition_prob), "share")
    state = network.nodes().selectExpr(
        "node", "0D AS visits", f"1D AS {_RESIDUAL_COLUMNS[0]}"
    )
    while True:
        estimate = _extrapolate(checkpoint(_propagate_residuals(network, state)))
        state = estimate.state
        # A unit of residual adds at most 1 / (1 - damping) visits; normalising doubles the bound.
        if 2 * estimate.pending / (1 - damping) <= tolerance * estimate.visits:
            return state.select(
                "node", (col("visits") / estimate.visits).alias("score")
            )


def compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Compute the weighted in-degree (`incoming`) and out-degree (`outgoing`) of each `node`."""
    endpoints = edges.selectExpr(
        "stack(2, target, true, source, false) AS (node, arrives)", "weight"
    )
    return endpoints.groupBy("node").agg(
        expr("sum(if(arrives, weight, 0)) AS incoming"),
        expr("sum(if(arrives, 0, weight)) AS outgoing"),
    )


def _propagate_residuals(network: Network, state: DataFrame) -> DataFrame:
    """Run one pass, adding a residual column per step."""
    for prev_col, next_col in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:]):
        passthrough = [
            expr(f"sum(if(stay, {name}, 0)) AS {name}") for name in state.columns[1:]
        ]
        residual = expr(f"sum(share * {prev_col}) AS {next_col}")
        state = (
            network.follow(state)
            .groupBy(col("target").alias("node"))
            .agg(*passthrough, residual)
        )
    return state


def _extrapolate(state: DataFrame) -> _PageRankState:
    """Combine the steps of a pass linearly to minimise the residual.

    The last step alone is also a candidate, so a pass never does worse than plain iteration.
    """
    candidate_weights = (_LAST_STEP_WEIGHTS, _solve_min_residual_weights(state))
    # The residual at one step counts towards the visits at every later step.
    candidates = [
        (f"visits + {_weighted_sum_sql(1 - np.cumsum(w))}", _weighted_sum_sql(w))
        for w in candidate_weights
    ]
    totals = state.selectExpr(
        *[
            f"array(sum({visits}), sum(abs({residual})))"
            for visits, residual in candidates
        ]
    ).first()
    estimates = [
        _PageRankState(
            state.selectExpr(
                "node", f"{visits} AS visits", f"{residual} AS {_RESIDUAL_COLUMNS[0]}"
            ),
            total_visits or 1.0,
            total_residual or 0.0,
        )
        for (visits, residual), (total_visits, total_residual) in zip(
            candidates, totals
        )
    ]
    return min(estimates, key=lambda estimate: estimate.pending)


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip(weights.tolist(), _RESIDUAL_COLUMNS)
    )


def _solve_min_residual_weights(state: DataFrame) -> np.ndarray:
    """Solve for step weights that sum to 1 and minimise the L2 norm of the combined residual."""
    size = len(_RESIDUAL_COLUMNS)
    pairs = list(combinations_with_replacement(range(size), 2))
    dot_products = state.selectExpr(
        *[f"sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]})" for i, j in pairs]
    ).first()
    gram = np.zeros((size, size))
    for (i, j), product in zip(pairs, dot_products):
        gram[i, j] = gram[j, i] = product or 0.0
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return _LAST_STEP_WEIGHTS
    # Successive residuals are nearly collinear, so rescale and regularise to avoid singularity.
    regularized = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(regularized, 1 / norms) / norms
    return weights / weights.sum()
