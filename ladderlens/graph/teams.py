"""Greedily build a team for every entity by repeatedly adding the best-fitting teammate.

Popular entities are in most teams and link to nearly every entity, so evaluating all their links
for every team would approach a cross join. Since fit is a mean of shares, the best candidate must
have a link whose share is at least the best fit. The members' highest-weight links give a lower
bound on that fit, and only links above the bound generate candidates. Shares sum to 1, so few
links qualify.

Each iteration therefore needs only a small subset of the links. If the links are too large to
broadcast, they are filtered to that subset before being joined to the teams.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.usage import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    log2_bucket,
)
from ladderlens.graph.links import Graph
from ladderlens.operators.joins import Lookup
from ladderlens.operators.ranking import ranking_order, top_n_per_group
from ladderlens.sources.scratch import (
    IterationMaterializer,
    materialize,
    materialize_with_cleanup,
)

# Fits that differ by at least this margin cannot tie after rounding.
_ROUNDING_MARGIN = 2 * 10.0**-COMPARISON_DECIMALS
_TEAM_COLUMNS = ["leader", "members", "fits"]


def build_teams(graph: Graph, size: int = 6) -> DataFrame:
    """Build a team of up to ``size`` members for each ``leader`` with links, one row per ``slot``.

    Each slot is filled by the non-member with the highest ``fit``: its link share averaged over
    the current members. A team stays below ``size`` if its members have no links to non-members.
    """
    if size < 1:
        raise ValueError("a team has at least its leader")
    links = graph.shares().drop("weight")
    links = Lookup(links.withColumn("magnitude", log2_bucket(F.col("share"))))
    heaviest = top_n_per_group(
        links.rows, ["entity"], ranking_order("share", "teammate"), size
    )
    heaviest = Lookup(heaviest.select("entity", "teammate", "share"))

    teams = graph.names.filter("outgoing IS NOT NULL").select(
        F.col("entity").alias("leader"),
        F.array("entity").alias("members"),
        F.array(F.lit(None).cast("double")).alias("fits"),
    )
    materializer = IterationMaterializer()
    for n_members in range(1, size):
        active_teams = teams.filter(F.size("members") == n_members)
        select_next = functools.partial(
            _select_next_members, active_teams, links, heaviest, n_members
        )
        next_members = (
            select_next()
            if links.is_broadcast()
            else materialize_with_cleanup(select_next)
        )
        has_teammate = F.col("teammate").isNotNull()
        updates = {
            name: F.when(
                has_teammate, F.array_append(name, F.col(value_col))
            ).otherwise(F.col(name))
            for name, value_col in (("members", "teammate"), ("fits", "fit"))
        }
        teams = materializer.store(
            teams.join(next_members, "leader", "left")
            .withColumns(updates)
            .select(*_TEAM_COLUMNS)
        )
    slots = teams.select("leader", F.posexplode(F.arrays_zip("members", "fits")))
    slots = slots.select("leader", F.col("pos") + 1, "col.members", "col.fits")
    return slots.toDF("leader", "slot", "member", "fit")


def _select_next_members(
    teams: DataFrame, links: Lookup, heaviest: Lookup, n_members: int
) -> DataFrame:
    """Return the ``teammate`` and ``fit`` of each team's next member."""
    team_keys = ["leader", "members"]
    fit_agg = (F.sum("share") / n_members).alias("fit")

    def explode_members(df: DataFrame) -> DataFrame:
        return df.withColumn("entity", F.explode("members"))

    def join_links(df: DataFrame, lookup: Lookup, *extra_keys: str) -> DataFrame:
        joined = lookup.join_to(
            explode_members(df), ["entity", *extra_keys], spread_by="leader"
        )
        return joined.filter(~F.array_contains("members", F.col("teammate")))

    def join_links_on(df: DataFrame, join_key: str) -> DataFrame:
        if links.is_broadcast():
            return join_links(df, links, join_key)
        materialized = materialize(df)
        return join_links(
            materialized,
            links.narrowed_to(explode_members(materialized), ["entity", join_key]),
            join_key,
        )

    lower_bounds = (
        join_links(teams.select(*team_keys), heaviest)
        .groupBy(*team_keys, "teammate")
        .agg(fit_agg)
        .groupBy(*team_keys)
        .agg((F.max("fit") - _ROUNDING_MARGIN).alias("floor"))
        .withColumn(
            "magnitude", F.explode(F.sequence(log2_bucket(F.col("floor")), F.lit(0)))
        )
    )
    candidate_links = join_links_on(lower_bounds, "magnitude").filter(
        F.col("share") >= F.col("floor")
    )
    candidates = candidate_links.select(*team_keys, "teammate").distinct()
    fits = (
        join_links_on(candidates, "teammate").groupBy("leader", "teammate").agg(fit_agg)
    )
    return top_n_per_group(
        fits, ["leader"], ranking_order(round_for_comparison("fit"), "teammate"), 1
    )
