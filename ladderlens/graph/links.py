"""The teammate graph: weighted, directed edges from entities to their teammates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.operators import joins
from ladderlens.operators.selection import explode_attribute
from ladderlens.sources.scratch import materialize, materialize_with_metrics

_BYTES_PER_ROW = 64


def teammate_links(facts: DataFrame) -> DataFrame:
    """Build one directed edge (``entity``, ``teammate``, ``weight``) per pair.

    The weight is the sum of the teammate's positive weights across the entity's facts. Empty names
    and self-loops are excluded. The teammate need not have facts of its own.
    """
    entity = F.col("entity")
    teammate = F.col("teammate")
    return (
        explode_attribute(facts, "teammates", keep=["entity"])
        .filter(
            (F.col("weight") > 0)
            & (entity != teammate)
            & (entity != "")
            & (teammate != "")
        )
        .groupBy(entity, teammate)
        .agg(F.sum("weight").alias("weight"))
    )


def mutual_pairs(links: DataFrame) -> DataFrame:
    """Return reciprocal edges as ``low < high`` pairs with the smaller of their two weights."""
    low = F.least("entity", "teammate")
    high = F.greatest("entity", "teammate")
    return (
        links.groupBy(low.alias("low"), high.alias("high"))
        .agg(F.min("weight").alias("weight"), F.count("*").alias("n_links"))
        .filter(F.col("n_links") == 2)
        .drop("n_links")
    )


class Graph:
    """Materialized edges and nodes (``names``) with ``outgoing`` and ``incoming`` weight totals."""

    def __init__(self, links: DataFrame):
        self.links = materialize(links)
        out_weights = self.links.select("entity", "weight").toDF("entity", "outgoing")
        in_weights = self.links.select("teammate", "weight").toDF("entity", "incoming")
        self.names, metrics = materialize_with_metrics(
            out_weights.unionByName(in_weights, allowMissingColumns=True)
            .groupBy("entity")
            .agg(
                F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming")
            ),
            n_names=F.count("*"),
            n_dead_ends=F.count_if(F.col("outgoing").isNull()),
            longest_name=F.zeroifnull(F.max(F.octet_length("entity"))),
            total_weight=F.zeroifnull(F.sum("outgoing")),
        )
        self.n_names: int = metrics["n_names"]
        self.n_dead_ends: int = metrics["n_dead_ends"]
        self.total_weight: float = metrics["total_weight"]
        row_bytes = _BYTES_PER_ROW + 2 * metrics["longest_name"]
        self._fits_broadcast = self.n_names * row_bytes <= joins.broadcast_limit(
            links.sparkSession
        )

    def look_up(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        how: str = "inner",
        *,
        spread_by: str
    ) -> DataFrame:
        """Join ``df`` to a lookup table with at most one row per node.

        The table is broadcast if its estimated size is small enough, assuming at most two names
        and a few numbers per row. Otherwise the join is salted to handle skew, because the most
        popular entity is linked to nearly all others.
        """
        if self._fits_broadcast:
            return df.join(F.broadcast(lookup_df), on, how)
        return joins.salted_join(df, lookup_df, [on], how, spread_by=spread_by)

    def arranged(self, df: DataFrame, on: str, *, spread_by: str) -> DataFrame:
        """Pre-partition ``df`` if needed, for caching ahead of repeated :meth:`look_up` calls."""
        return (
            df
            if self._fits_broadcast
            else joins.repartition_with_salt(df, [on], spread_by=spread_by)
        )

    def shares(self) -> DataFrame:
        """Return the edges with ``share``, their fraction of the entity's total outgoing weight."""
        outgoing = self.names.select("entity", "outgoing")
        links = self.look_up(self.links, outgoing, "entity", spread_by="teammate")
        share = F.col("weight") / F.col("outgoing")
        return links.select("entity", "teammate", "weight", share.alias("share"))


def teammate_graph(facts: DataFrame) -> Graph:
    """Build a :class:`Graph` from the facts' :func:`teammate_links`."""
    return Graph(teammate_links(facts))


def synergy(graph: Graph) -> DataFrame:
    """Measure how much more often two entities team up than the teammate's popularity predicts.

    ``share`` is the edge's fraction of the entity's outgoing weight. ``lift`` is that share divided
    by the teammate's fraction of all incoming weight.
    """
    popularity = graph.names.select("entity", F.col("incoming") / graph.total_weight)
    popularity = popularity.toDF("teammate", "popularity")
    links = graph.look_up(graph.shares(), popularity, "teammate", spread_by="entity")
    lift = F.col("share") / F.col("popularity")
    return links.select("entity", "teammate", "weight", "share", lift.alias("lift"))
