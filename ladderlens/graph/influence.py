"""Entity centrality in the teammate graph, computed with weighted PageRank.

Every pass over the edges requires a join, so this uses Anderson acceleration, from "Iterative
Procedures for Nonlinear Integral Equations" (1965). Each iteration starts from the linear
combination of recent results that minimizes the residual. This halves the number of passes.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.graph.links import Graph
from ladderlens.sources.scratch import IterationMaterializer, cached

log = logging.getLogger(__name__)

PASSES_PER_STEP = 2
EXTRAPOLATION_HISTORY_SIZE = 6
# Only plain power iteration is guaranteed to converge, so stop extrapolating after this many steps.
MAX_EXTRAPOLATION_STEPS = 40
MAX_STEPS = 1000


def influence(
    graph: Graph, damping: float = 0.85, tolerance: float = 2e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of every node. The scores sum to 1.

    Each node distributes the ``damping`` fraction of its score over its outgoing edges by weight,
    or uniformly over all nodes if it has none. Iteration stops when no score's relative change
    exceeds ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "damping must lie from 0 to below 1, and tolerance be at least 1e-12"
        )
    if not graph.n_names:
        return graph.names.select("entity", F.lit(0.0).alias("score"))
    transitions = graph.arranged(
        graph.shares().drop("weight"), "entity", spread_by="teammate"
    )
    with cached(transitions):
        return _iterate_until_converged(graph, transitions, damping, tolerance)


def _iterate_until_converged(
    graph: Graph, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate to convergence. ``dangling_mass`` is the total score of nodes with no out-edges."""
    empty_array = F.array().cast("array<double>")
    nodes = graph.names.withColumns({"results": empty_array, "changes": empty_array})
    start_score = F.lit(1 / graph.n_names)
    dangling_mass = graph.n_dead_ends / graph.n_names
    materializer = IterationMaterializer()
    for step in range(1, MAX_STEPS + 1):
        base_score = (1 - damping + damping * dangling_mass) / graph.n_names
        updated = _propagate_scores(
            graph,
            transitions,
            nodes.withColumn("start", start_score),
            base_score,
            damping,
        )
        history_size = (
            min(step, EXTRAPOLATION_HISTORY_SIZE)
            if step <= MAX_EXTRAPOLATION_STEPS
            else 1
        )
        nodes, metrics = materializer.store_measured(
            updated, **_iteration_metrics(history_size)
        )
        log.info(
            "step %d changed scores by up to %.1e of themselves",
            step,
            metrics["change"],
        )
        if metrics["change"] <= tolerance:
            score = F.get("results", 0) / metrics["totals"][0]
            return nodes.select("entity", score.alias("score"))
        weights = _solve_extrapolation_weights(
            np.reshape(metrics["products"], (history_size, history_size)),
            metrics["totals"],
        )
        start_score = sum(
            weight * F.get("results", lag) for lag, weight in enumerate(weights)
        )
        dangling_mass = float(np.dot(weights, metrics["stranded"]))
    raise RuntimeError(f"the scores did not settle within {MAX_STEPS} steps")


def _propagate_scores(
    graph: Graph,
    transitions: DataFrame,
    nodes: DataFrame,
    base_score: float,
    damping: float,
) -> DataFrame:
    """Propagate the ``start`` scores along the edges, adding ``base_score`` to every node.

    The new score and its relative change are prepended to ``results`` and ``changes``.
    """
    # Keep per-iteration literals out of the passes so that their code is compiled only once.
    score = F.col("score")
    base_scores = nodes.select("entity", F.lit(base_score).alias("score"))
    scores = nodes.select("entity", F.col("start").alias("score"))
    for _ in range(PASSES_PER_STEP):
        links = graph.look_up(transitions, scores, "entity", spread_by="teammate")
        contributions = base_scores.union(
            links.select("teammate", damping * F.col("share") * score)
        )
        scores = contributions.groupBy("entity").agg(F.sum(score).alias("score"))
    min_score = (1 - damping) / graph.n_names
    residual = (score - F.col("start")) / F.greatest(score, F.lit(min_score))
    return nodes.join(scores, "entity").select(
        "entity",
        "outgoing",
        F.slice(F.array_prepend("results", score), 1, EXTRAPOLATION_HISTORY_SIZE).alias(
            "results"
        ),
        F.slice(
            F.array_prepend("changes", residual), 1, EXTRAPOLATION_HISTORY_SIZE
        ).alias("changes"),
    )


def _iteration_metrics(history_size: int) -> dict[str, Column]:
    """Build convergence and extrapolation aggregates over the latest ``history_size`` results."""
    results = [F.get("results", lag) for lag in range(history_size)]
    residuals = [F.get("changes", lag) for lag in range(history_size)]
    is_dangling = F.col("outgoing").isNull().cast("int")
    return {
        "change": F.max(F.abs(residuals[0])),
        "totals": F.array(*(F.sum(result) for result in results)),
        "stranded": F.array(*(F.sum(result * is_dangling) for result in results)),
        "products": F.array(*(F.sum(x * y) for x in residuals for y in residuals)),
    }


def _solve_extrapolation_weights(
    gram_matrix: np.ndarray, totals: list[float]
) -> list[float]:
    """Solve for the weights that minimize the residual, subject to the scores summing to 1."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlations, scale * totals)
    return (weights / np.dot(weights, totals)).tolist()
