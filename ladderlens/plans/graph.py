"""Queries on the teammate graph."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.graph import archetypes, cores, influence, links, reach, teams
from ladderlens.plans import dataset, sql

START_ENTITY = "Tessavel-Dusk"

_LINKS = f"""links AS (
    SELECT entity, name AS teammate, sum(weight) AS weight FROM {sql.entries("teammates")}
    WHERE weight > 0 AND entity <> name AND entity <> '' AND name <> '' GROUP BY ALL)"""


def _read_teammate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    return links.teammate_links(dataset.facts(spark, sf_dir))


def teammate_synergy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each teammate pair's lift: co-occurrence relative to what popularity predicts."""
    return links.synergy(links.Graph(_read_teammate_links(spark, sf_dir)))


TEAMMATE_SYNERGY_SQL = f"""
WITH {_LINKS}
SELECT *, share / (sum(weight) OVER (PARTITION BY teammate) / sum(weight) OVER ()) AS lift
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY entity) AS share FROM links)
"""


def team_cores_of_three(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` triangles of mutual teammates, ranked by minimum edge weight."""
    return cores.strongest_cores(_read_teammate_links(spark, sf_dir), n)


TEAM_CORES_OF_THREE_SQL = f"""
WITH {_LINKS},
pairs AS (
    SELECT there.entity AS low, back.entity AS high, least(there.weight, back.weight) AS weight
    FROM links there JOIN links back
        ON back.entity = there.teammate AND back.teammate = there.entity
    WHERE there.entity < back.entity),
trios AS (
    SELECT ab.low AS entity_a, ab.high AS entity_b, bc.high AS entity_c,
           least(ab.weight, bc.weight, ac.weight) AS strength
    FROM pairs ab JOIN pairs bc ON bc.low = ab.high
        JOIN pairs ac ON ac.low = ab.low AND ac.high = bc.high)
SELECT row_number() OVER (ORDER BY strength DESC, entity_a, entity_b, entity_c)::INT AS rank, *
FROM trios QUALIFY rank <= 100 ORDER BY rank
"""


def teammate_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each entity's centrality in the teammate graph using weighted PageRank."""
    return influence.influence(links.Graph(_read_teammate_links(spark, sf_dir)))


def teammate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components in the graph of mutual top-10 teammates."""
    return reach.partner_groups(links.Graph(_read_teammate_links(spark, sf_dir)))


TEAMMATE_GROUPS_SQL = f"""
WITH RECURSIVE {_LINKS},
favourites AS (
    SELECT entity, teammate FROM links
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY weight DESC, teammate) <= 10),
partners AS (FROM favourites INTERSECT SELECT teammate, entity FROM favourites),
connected AS (
    SELECT name AS entity, name AS member
    FROM (SELECT unnest([entity, teammate]) AS name FROM links)
    UNION
    SELECT connected.entity, teammate FROM connected JOIN partners ON partners.entity = member)
SELECT entity, min(member) AS group_name, count(*) AS group_size FROM connected GROUP BY ALL
"""


def teammate_hops(
    spark: SparkSession, sf_dir: str, start: str = START_ENTITY
) -> DataFrame:
    """Compute the shortest-path hop count from ``start`` to each reachable entity."""
    return reach.hops_from(_read_teammate_links(spark, sf_dir), start)


TEAMMATE_HOPS_SQL = f"""
WITH RECURSIVE {_LINKS},
reached(entity, hops, via) USING KEY (entity) AS (
    SELECT '{START_ENTITY}', 0, NULL::VARCHAR
    UNION ALL
    SELECT teammate, min(hops) + 1, first(entity ORDER BY weight DESC, entity)
    FROM reached JOIN links USING (entity)
    WHERE teammate NOT IN (SELECT entity FROM recurring.reached)
    GROUP BY teammate)
FROM reached
"""


def team_archetypes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify team archetypes by community detection on the teammate graph."""
    return archetypes.team_archetypes(_read_teammate_links(spark, sf_dir))


def build_full_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a team of six per entity, greedily adding the best fit for the current members."""
    return teams.build_teams(links.Graph(_read_teammate_links(spark, sf_dir)))


BUILD_FULL_TEAMS_SQL = f"""
WITH RECURSIVE {_LINKS},
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY entity) AS share FROM links),
teams(leader, members, fit) AS (
    SELECT DISTINCT entity, [entity], NULL::DOUBLE FROM links
    UNION ALL
    SELECT leader, list_append(members, teammate), fit
    FROM (SELECT leader, members, teammate, sum(share) / len(members) AS fit
          FROM (SELECT leader, members, unnest(members) AS entity FROM teams)
              JOIN shares USING (entity)
          WHERE len(members) < 6 AND NOT list_contains(members, teammate)
          GROUP BY leader, members, teammate)
    QUALIFY row_number() OVER (PARTITION BY leader ORDER BY round(fit, 9) DESC, teammate) = 1)
SELECT leader, len(members)::INT AS slot, members[-1] AS member, fit FROM teams
"""
