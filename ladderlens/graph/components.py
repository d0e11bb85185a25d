"""Connected components for arbitrary graphs, including those with highly skewed degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.operators.joins import estimate_row_bytes, size_aware_join
from ladderlens.sources.scratch import IterationMaterializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Edges must satisfy ``low < high``. They are rewired into stars by the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows
    logarithmically with path length, and no iteration collects a node's neighbours in one task.
    """
    materializer = IterationMaterializer(keep=2)
    edges = edges.select("low", "high")
    while True:
        edges = materializer.store(edges.distinct())
        symmetric_edges = edges.union(edges.select("high", "low")).toDF("node", "other")
        nodes = symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("other")).alias("component"),
            F.count("*").alias("degree"),
        )
        # In a star, only the smallest node has more than one neighbour.
        is_inner = (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        nodes, metrics = materializer.store_measured(
            nodes,
            n_inner=F.count_if(is_inner),
            n_bytes=F.sum(estimate_row_bytes(nodes)),
        )
        if not metrics["n_inner"]:
            return nodes.drop("degree")
        edges = _run_star_contraction(edges, nodes.drop("degree"), metrics["n_bytes"])


def _run_star_contraction(
    edges: DataFrame, nodes: DataFrame, n_bytes: int
) -> DataFrame:
    """Rewire each node's larger neighbours, then its smaller ones, to its neighbourhood minimum."""
    min_neighbours = nodes.toDF("low", "target")
    rewired = size_aware_join(
        edges, min_neighbours, ["low"], n_bytes=n_bytes, spread_by="high"
    ).drop("low")
    min_neighbours = rewired.groupBy("high").agg(F.min("target").alias("low"))
    return (
        size_aware_join(
            rewired, min_neighbours, ["high"], n_bytes=n_bytes, spread_by="target"
        )
        .select("low", F.explode(F.array("high", "target")).alias("high"))
        .filter("low < high")
    )
