"""Queries over entity attributes: teammates, items, moves, natures and spreads."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators import attributes, moves
from ladderlens.operators.selection import ATTRIBUTES
from ladderlens.plans import dataset, sql
from ladderlens.plans.dataset import ENTITY, MOVE


def _totals_sql(attribute: str) -> str:
    return f"""
    SELECT name AS {ATTRIBUTES[attribute]}, sum(weight) AS total_weight
    FROM {sql.entries(attribute)} WHERE entity = '{ENTITY}'
    GROUP BY name ORDER BY total_weight DESC NULLS LAST, name"""


def _top_sql(attribute: str) -> str:
    order = f"total_weight DESC NULLS LAST, {ATTRIBUTES[attribute]}"
    return f"""
    SELECT row_number() OVER (ORDER BY {order})::INT AS rank, *
    FROM ({_totals_sql(attribute)}) QUALIFY rank <= 10 ORDER BY rank"""


def teammate_totals(
    spark: SparkSession, sf_dir: str, entity: str = ENTITY
) -> DataFrame:
    """Return an entity's teammates, ordered by total weight."""
    return attributes.attribute_totals(
        dataset.facts(spark, sf_dir), entity, "teammates"
    )


TEAMMATE_TOTALS_SQL = _totals_sql("teammates")


def item_totals(spark: SparkSession, sf_dir: str, entity: str = ENTITY) -> DataFrame:
    """Return an entity's items, ordered by total weight."""
    return attributes.attribute_totals(dataset.facts(spark, sf_dir), entity, "items")


ITEM_TOTALS_SQL = _totals_sql("items")


def move_totals(spark: SparkSession, sf_dir: str, entity: str = ENTITY) -> DataFrame:
    """Return an entity's moves, ordered by total weight."""
    return attributes.attribute_totals(dataset.facts(spark, sf_dir), entity, "moves")


MOVE_TOTALS_SQL = _totals_sql("moves")


def nature_totals(spark: SparkSession, sf_dir: str, entity: str = ENTITY) -> DataFrame:
    """Return an entity's natures, derived from its spread keys and ordered by total weight."""
    return attributes.attribute_totals(dataset.facts(spark, sf_dir), entity, "natures")


NATURE_TOTALS_SQL = _totals_sql("natures")


def spread_totals(spark: SparkSession, sf_dir: str, entity: str = ENTITY) -> DataFrame:
    """Return an entity's spreads, ordered by total weight."""
    return attributes.attribute_totals(dataset.facts(spark, sf_dir), entity, "spreads")


SPREAD_TOTALS_SQL = _totals_sql("spreads")


def top_teammates(
    spark: SparkSession, sf_dir: str, entity: str = ENTITY, n: int = 10
) -> DataFrame:
    """Return an entity's top ``n`` teammates by total weight."""
    return attributes.top_attribute(
        dataset.facts(spark, sf_dir), entity, "teammates", n
    )


TOP_TEAMMATES_SQL = _top_sql("teammates")


def top_items(
    spark: SparkSession, sf_dir: str, entity: str = ENTITY, n: int = 10
) -> DataFrame:
    """Return an entity's top ``n`` items by total weight."""
    return attributes.top_attribute(dataset.facts(spark, sf_dir), entity, "items", n)


TOP_ITEMS_SQL = _top_sql("items")


def top_moves(
    spark: SparkSession, sf_dir: str, entity: str = ENTITY, n: int = 10
) -> DataFrame:
    """Return an entity's top ``n`` moves by total weight."""
    return attributes.top_attribute(dataset.facts(spark, sf_dir), entity, "moves", n)


TOP_MOVES_SQL = _top_sql("moves")


def move_history(spark: SparkSession, sf_dir: str, move: str = MOVE) -> DataFrame:
    """Return a move's total weight per period."""
    return attributes.move_history(dataset.facts(spark, sf_dir), move)


MOVE_HISTORY_SQL = f"""
SELECT period, sum(weight) AS total_weight FROM {sql.ENTRIES_OF_MOVE} GROUP BY ALL ORDER BY period
"""


def move_history_series(
    spark: SparkSession, sf_dir: str, move: str = MOVE
) -> DataFrame:
    """Return a move's total weight as a time series with a ``month`` date column."""
    return attributes.move_history_series(dataset.facts(spark, sf_dir), move)


MOVE_HISTORY_SERIES_SQL = f"""
SELECT period, {sql.MONTH} AS month, total_weight
FROM ({MOVE_HISTORY_SQL}) ORDER BY month NULLS LAST, period
"""


def top_attributes_per_entity(
    spark: SparkSession, sf_dir: str, n: int = 10
) -> DataFrame:
    """Return each entity's top ``n`` teammates, items, moves, abilities, natures and spreads."""
    return attributes.top_attributes_per_entity(dataset.facts(spark, sf_dir), n)


TOP_ATTRIBUTES_PER_ENTITY_SQL = f"""
SELECT entity, attribute, rank, name, total_weight FROM {sql.RANKED_NAMES} WHERE rank <= 10
"""


def standard_build_per_entity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most common ability, item, spread and four moves per entity and period."""
    return attributes.standard_builds(dataset.facts(spark, sf_dir))


STANDARD_BUILD_PER_ENTITY_SQL = f"""
WITH totals AS (
    SELECT entity, period, attribute, name, sum(weight) AS weight
    FROM {sql.all_entries("abilities", "items", "spreads", "moves")}
    WHERE weight > 0 AND name <> '' GROUP BY ALL),
choices AS (
    SELECT entity, period,
           list(name ORDER BY weight DESC, name) FILTER (attribute = 'abilities') AS abilities,
           list(name ORDER BY weight DESC, name) FILTER (attribute = 'items') AS items,
           list(name ORDER BY weight DESC, name) FILTER (attribute = 'spreads') AS spreads,
           list(name ORDER BY weight DESC, name) FILTER (attribute = 'moves') AS moves
    FROM totals GROUP BY ALL)
SELECT entity, period, abilities[1] AS ability, items[1] AS item, spreads[1] AS spread,
       moves[1] AS move_1, moves[2] AS move_2, moves[3] AS move_3, moves[4] AS move_4
FROM (SELECT DISTINCT entity, period FROM usage_facts) LEFT JOIN choices USING (entity, period)
"""


def attribute_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total weight and share per period of every move, item, ability and nature."""
    return attributes.attribute_histories(dataset.facts(spark, sf_dir))


ATTRIBUTE_HISTORIES_SQL = f"""
SELECT attribute, name, period, sum(weight) AS total_weight,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY attribute, period) AS share,
       count(DISTINCT entity) AS n_entities
FROM {sql.all_entries("moves", "items", "abilities", "natures")}
WHERE weight > 0 GROUP BY attribute, name, period
"""


def spread_point_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted mean stat point allocation per entity and nature."""
    return attributes.spread_point_profile(dataset.facts(spark, sf_dir))


_MEAN_POINTS = ", ".join(
    f"sum(try_cast(points[{stat}] AS INT) * weight) / sum(weight) AS mean_{stat}"
    for stat in range(1, 7)
)

SPREAD_POINT_PROFILE_SQL = f"""
SELECT entity, split_part(name, ':', 1) AS nature, sum(weight) AS total_weight,
       count(DISTINCT name) AS n_spreads, {_MEAN_POINTS}
FROM (SELECT *, string_split(split_part(name, ':', 2), '/') AS points FROM {sql.entries("spreads")})
WHERE weight > 0 AND regexp_full_match(name, '[^:]*:([0-9]{{1,3}}/){{5}}[0-9]{{1,3}}')
GROUP BY ALL
"""


def signature_moves(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Return each entity's ``n`` most distinctive moves, ranked by share-weighted log lift."""
    return moves.signature_moves(dataset.facts(spark, sf_dir), n)


SIGNATURE_MOVES_SQL = f"""
WITH weights AS (
    SELECT entity, name AS move, sum(weight) AS weight
    FROM {sql.entries("moves")} WHERE weight > 0 AND name <> '' GROUP BY ALL),
shares AS (
    SELECT entity, move, weight / sum(weight) OVER (PARTITION BY entity) AS share,
           share / (sum(weight) OVER (PARTITION BY move) / sum(weight) OVER ()) AS lift
    FROM weights)
SELECT entity,
       row_number() OVER (
           PARTITION BY entity ORDER BY round(share * ln(lift), 9) DESC, move)::INT AS rank,
       move, share, lift
FROM shares WHERE round(lift, 9) > 1 QUALIFY rank <= 3
"""


def yearly_moveset_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each entity's year-over-year moveset drift and the move that gained the most share."""
    return moves.moveset_drift(dataset.facts(spark, sf_dir))


YEARLY_MOVESET_DRIFT_SQL = f"""
WITH shares AS (
    SELECT entity, period[1:4]::INT AS year, name AS move,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY entity, year) AS share
    FROM {sql.entries("moves")} WHERE weight > 0 AND name <> '' AND {sql.is_month()}
    GROUP BY entity, year, name),
changes AS (
    SELECT *, coalesce(share, 0) - coalesce(past_share, 0) AS change
    FROM shares FULL JOIN (SELECT entity, year + 1 AS year, move, share AS past_share FROM shares)
        USING (entity, year, move))
SELECT entity, year, count(share) AS n_moves, sum(abs(change)) / 2 AS drift,
       first(move ORDER BY round(change, 9) DESC, move) FILTER (round(change, 9) > 0) AS rising_move
FROM changes GROUP BY ALL HAVING count(share) > 0 AND count(past_share) > 0
"""
