"""Graph reachability: hop distances from an entity, and connected groups of close partners."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.graph.components import connected_components
from ladderlens.graph.links import Graph, mutual_pairs
from ladderlens.operators.joins import repartition_with_salt, salted_join
from ladderlens.operators.ranking import ranking_order, argmax, top_n_per_group
from ladderlens.sources.scratch import AppendOnlyStore, cached


def hops_from(links: DataFrame, start: str) -> DataFrame:
    """Find all nodes reachable from ``start`` by breadth-first search with no depth limit.

    ``hops`` is the shortest path length, and ``via`` is the predecessor at the previous depth with
    the highest-weight edge to the node.
    """
    start_node = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(start).alias("entity"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via"),
    )
    visited = AppendOnlyStore(start_node)
    predecessor = argmax("entity", "weight")
    with cached(
        repartition_with_salt(links, ["entity"], spread_by="teammate")
    ) as salted_links:
        for hops in itertools.count(1):
            frontier = visited.rows.filter(F.col("hops") == hops - 1).select("entity")
            next_frontier = (
                salted_join(salted_links, frontier, ["entity"], spread_by="teammate")
                .groupBy("teammate")
                .agg(F.lit(hops).alias("hops"), predecessor.alias("via"))
                .withColumnRenamed("teammate", "entity")
                .join(visited.rows, "entity", "left_anti")
            )
            if not visited.add(next_frontier):
                return visited.rows


def partner_groups(graph: Graph, favourites: int = 10) -> DataFrame:
    """Group nodes into connected components of mutual partners.

    Two nodes are partners if each is among the other's top ``favourites`` teammates by weight. A
    group is named after its first member in sort order. A node without partners forms a singleton.
    """
    top_links = top_n_per_group(
        graph.links, ["entity"], ranking_order("weight", "teammate"), favourites
    )
    components = connected_components(mutual_pairs(top_links))
    members = graph.names.join(
        components, F.col("entity") == F.col("node"), "left"
    ).select("entity", F.coalesce("component", "entity").alias("group_name"))
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    members_with_size = graph.look_up(
        members, group_sizes, "group_name", spread_by="entity"
    )
    return members_with_size.select("entity", "group_name", "group_size")
