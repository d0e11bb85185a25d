"""Team archetypes, found by community detection on the teammate graph.

Modularity is optimized following the Louvain method of Blondel et al., "Fast unfolding of
communities in large networks" (2008): nodes move to the neighbouring community with the highest
gain, then the process repeats on whole communities. Modularity discounts edges explained by
popularity alone, which prevents hub entities from pulling all others into one community.
"""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.usage import round_for_comparison
from ladderlens.graph.links import Graph
from ladderlens.operators.ranking import argmax
from ladderlens.sources.scratch import IterationMaterializer, materialize

log = logging.getLogger(__name__)

# Updating all nodes at once would make neighbours swap communities indefinitely.
NODE_UPDATE_PERCENT = 75


def team_archetypes(links: DataFrame, min_gain: float = 0.003) -> DataFrame:
    """Assign every entity and teammate in the links to one archetype.

    An ``archetype`` is named after the member most strongly connected to it. ``loyalty`` is the
    fraction of an entity's edge weight within its archetype. Node moves and community merges
    continue while an iteration improves modularity by at least ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    graph = _to_undirected(links)
    members, gain = _optimize_communities(graph, min_gain)
    while gain >= min_gain:
        community_edges = (
            _with_communities(graph, members)
            .groupBy("community", "target")
            .sum("weight")
        )
        merged, gain = _optimize_communities(
            Graph(community_edges.toDF("entity", "teammate", "weight")), min_gain
        )
        merge_mapping = merged.toDF("community", "merged")
        relabelled = graph.look_up(
            members, merge_mapping, "community", spread_by="entity"
        )
        members = materialize(
            relabelled.select("entity", F.col("merged").alias("community"))
        )
    return _summarize_archetypes(graph, members)


def _to_undirected(links: DataFrame) -> Graph:
    """Build an undirected graph, log-scaling weights so that the largest do not dominate."""
    symmetric_edges = links.union(links.select("teammate", "entity", "weight"))
    log_weight = F.log1p(F.sum("weight")).alias("weight")
    return Graph(symmetric_edges.groupBy("entity", "teammate").agg(log_weight))


def _optimize_communities(graph: Graph, min_gain: float) -> tuple[DataFrame, float]:
    """Run local moves from singleton communities. Return the assignments and modularity gain."""
    members = graph.names.withColumns(
        {"community": F.col("entity"), "lot": F.xxhash64("entity")}
    )
    if not graph.n_names:
        return members.select("entity", "community"), 0.0
    # The best assignment so far is at most two iterations behind the latest.
    materializer = IterationMaterializer(keep=3)
    proposed, initial_modularity = _move(graph, members, materializer)
    best_modularity = initial_modularity
    for sweep in itertools.count(1):
        next_proposed, modularity = _move(graph, proposed, materializer)
        log.info(
            "modularity %.4f after sweep %d over %d names",
            modularity,
            sweep,
            graph.n_names,
        )
        gain = modularity - best_modularity
        if gain > 0:
            members, best_modularity = proposed, modularity
        if gain < min_gain:
            return (
                members.select("entity", "community"),
                best_modularity - initial_modularity,
            )
        proposed = next_proposed


def _move(
    graph: Graph, members: DataFrame, materializer: IterationMaterializer
) -> tuple[DataFrame, float]:
    """Move hash-sampled nodes to their best community. Also return the pre-move modularity."""
    # Surplus is a node's edge weight to a community minus the weight expected from their degrees.
    # A node's own degree and self-loop contribute equally in any community, so gain excludes them.
    is_current = F.col("target") == F.col("community")
    degree = F.col("outgoing")
    volume = F.col("volume")
    surplus = F.col("tie") - degree * volume / graph.total_weight
    self_surplus = F.col("own_tie") - degree * degree / graph.total_weight
    gain = round_for_comparison(
        F.when(is_current, surplus - self_surplus).otherwise(surplus)
    )

    # A singleton only moves to a community of at least its volume, to keep pairs from swapping.
    candidate = F.struct(-gain, ~is_current, "target")
    is_singleton = F.some(is_current & (volume == degree))
    best = F.when(is_singleton, F.min(F.when(volume >= degree, candidate))).otherwise(
        F.min(candidate)
    )
    is_sampled = F.pmod("lot", F.lit(100)) < NODE_UPDATE_PERCENT
    by_node = _candidate_communities(graph, members).groupBy(
        "entity", "outgoing", "lot"
    )
    updated, metrics = materializer.store_measured(
        by_node.agg(
            F.when(is_sampled, best["target"])
            .otherwise(F.first("community"))
            .alias("community"),
            F.sum(F.when(is_current, surplus)).alias("surplus"),
        ),
        surplus=F.sum("surplus"),
    )
    rehashed = updated.drop("surplus").withColumn("lot", F.xxhash64("lot"))
    return rehashed, metrics["surplus"] / graph.total_weight


def _candidate_communities(graph: Graph, members: DataFrame) -> DataFrame:
    """Return one row per node and ``target`` community: its own and each neighbouring one.

    ``tie`` is the node's edge weight to the target, ``own_tie`` is the self-loop portion of that
    weight, and ``volume`` is the total weighted degree of the target's members.
    """
    targets = members.select("entity", "community").toDF("teammate", "target")
    edges = graph.look_up(graph.links, targets, "teammate", spread_by="entity")
    self_loop_weight = F.when(F.col("entity") == F.col("teammate"), F.col("weight"))
    candidates = (
        edges.unionByName(targets.toDF("entity", "target"), allowMissingColumns=True)
        .groupBy("entity", "target")
        .agg(F.sum("weight").alias("tie"), F.sum(self_loop_weight).alias("own_tie"))
        .fillna(0.0)
    )
    volumes = members.groupBy("community").sum("outgoing").toDF("target", "volume")
    candidates = graph.look_up(candidates, volumes, "target", spread_by="entity")
    return graph.look_up(candidates, members, "entity", spread_by="target")


def _with_communities(graph: Graph, members: DataFrame) -> DataFrame:
    """Add the entity's ``community`` and the teammate's community (``target``) to each edge."""
    links = graph.look_up(graph.links, members, "entity", spread_by="teammate")
    return graph.look_up(
        links, members.toDF("teammate", "target"), "teammate", spread_by="entity"
    )


def _summarize_archetypes(graph: Graph, members: DataFrame) -> DataFrame:
    internal_weight = F.sum(
        F.when(F.col("target") == F.col("community"), F.col("weight")).otherwise(0.0)
    )
    member_stats = materialize(
        _with_communities(graph, members)
        .groupBy("entity", "community")
        .agg(
            internal_weight.alias("inside"),
            (internal_weight / F.sum("weight")).alias("loyalty"),
        )
    )
    # Weight by loyalty to avoid naming an archetype after a hub entity that fits every team.
    representative = argmax(
        "entity", round_for_comparison(F.col("inside") * F.col("loyalty"))
    )
    archetypes = member_stats.groupBy("community").agg(
        representative.alias("archetype"), F.count("*").alias("archetype_size")
    )
    labelled = graph.look_up(member_stats, archetypes, "community", spread_by="entity")
    return labelled.select("entity", "archetype", "archetype_size", "loyalty")
