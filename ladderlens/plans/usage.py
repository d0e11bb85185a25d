"""Queries that rank entities by usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators import ladders, ranking, usage
from ladderlens.operators.requests import DEFAULT_TREND_END, DEFAULT_TREND_START
from ladderlens.plans import dataset, sql
from ladderlens.plans.dataset import RANGE_END, RANGE_START

COMPARED_ENTITIES = ("Vorrukai", "Quillomar", "Tessavel-Dusk", "Nobody")

_LISTINGS = f"""listings AS (
    SELECT entity, period, source_file, {sql.LADDER} AS ladder, avg(usage_ratio) AS ratio
    FROM usage_facts WHERE usage_ratio IS NOT NULL AND {sql.is_month()} GROUP BY ALL)"""


def mean_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all entities ordered by mean uses per battle."""
    return usage.mean_usage(dataset.facts(spark, sf_dir))


MEAN_USAGE_SQL = """
SELECT entity, avg(usage_ratio) AS mean_usage FROM usage_facts
GROUP BY entity ORDER BY mean_usage DESC NULLS LAST, entity
"""


def mean_usage_in_range(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return entities ordered by mean uses per battle within a period range."""
    return usage.mean_usage(dataset.facts(spark, sf_dir), start, end)


MEAN_USAGE_IN_RANGE_SQL = f"""
SELECT entity, avg(usage_ratio) AS mean_usage FROM usage_facts WHERE {sql.IN_RANGE}
GROUP BY entity ORDER BY mean_usage DESC NULLS LAST, entity
"""


def total_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all entities ordered by total usage count."""
    return usage.total_usage(dataset.facts(spark, sf_dir))


TOTAL_USAGE_SQL = """
SELECT entity, sum(raw_count)::BIGINT AS total_count FROM usage_facts
GROUP BY entity ORDER BY total_count DESC NULLS LAST, entity
"""


def total_usage_in_range(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Return entities ordered by total usage count within a period range."""
    return usage.total_usage(dataset.facts(spark, sf_dir), start, end)


TOTAL_USAGE_IN_RANGE_SQL = f"""
SELECT entity, sum(raw_count)::BIGINT AS total_count FROM usage_facts WHERE {sql.IN_RANGE}
GROUP BY entity ORDER BY total_count DESC NULLS LAST, entity
"""


def top_n(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` entities by total usage count, with their ranks."""
    return ranking.top_n(
        total_usage(spark, sf_dir), ranking.ranking_order("total_count", "entity"), n
    )


TOP_N_SQL = f"""
SELECT row_number() OVER (ORDER BY total_count DESC NULLS LAST, entity)::INT AS rank, *
FROM ({TOTAL_USAGE_SQL}) QUALIFY rank <= 20 ORDER BY rank
"""


def top_usage_pct(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` entities by the percentage of teams that use them."""
    return usage.top_usage_pct(dataset.facts(spark, sf_dir), n)


TOP_USAGE_PCT_SQL = sql.top_usage("usage_facts")


def top_usage_pct_in_range(
    spark: SparkSession,
    sf_dir: str,
    start: str = RANGE_START,
    end: str = RANGE_END,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` entities by team usage percentage within a period range."""
    return usage.top_usage_pct(dataset.facts(spark, sf_dir), n, start, end)


TOP_USAGE_PCT_IN_RANGE_SQL = sql.top_usage(f"(FROM usage_facts WHERE {sql.IN_RANGE})")


def usage_trend(
    spark: SparkSession,
    sf_dir: str,
    entities: Sequence[str] = COMPARED_ENTITIES,
    start: str = DEFAULT_TREND_START,
    end: str = DEFAULT_TREND_END,
) -> DataFrame:
    """Return the monthly usage percentage for each of the given entities."""
    return usage.usage_trend(dataset.facts(spark, sf_dir), entities, start, end)


USAGE_TREND_SQL = f"""
SELECT entity, period, {sql.MONTH} AS month, {sql.MEAN_PCT} AS usage_pct
FROM usage_facts
WHERE entity IN {COMPARED_ENTITIES}
  AND period BETWEEN '{DEFAULT_TREND_START}' AND '{DEFAULT_TREND_END}'
GROUP BY ALL ORDER BY entity, month NULLS LAST, period
"""


def ladder_usage_leaderboard(
    spark: SparkSession, sf_dir: str, n: int = 20
) -> DataFrame:
    """Return the ``n`` most used entities per ladder, with their overall usage."""
    return ladders.ladder_leaderboard(dataset.facts(spark, sf_dir), n)


LADDER_USAGE_LEADERBOARD_SQL = f"""
WITH in_ladder AS (
    SELECT {sql.LADDER} AS ladder, entity, {sql.MEAN_PCT} AS usage_pct
    FROM usage_facts WHERE usage_ratio IS NOT NULL GROUP BY ALL),
overall AS (SELECT entity, {sql.MEAN_PCT} AS overall_pct FROM usage_facts GROUP BY ALL)
SELECT ladder,
       row_number() OVER (PARTITION BY ladder ORDER BY {sql.USAGE_RANKING_ORDER})::INT AS rank,
       entity, usage_pct, overall_pct
FROM in_ladder JOIN overall USING (entity) QUALIFY rank <= 20
"""


def mean_usage_with_absences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean usage since each entity's first period, counting absences as zero usage."""
    return usage.mean_usage_with_absences(dataset.facts(spark, sf_dir))


MEAN_USAGE_WITH_ABSENCES_SQL = f"""
WITH {_LISTINGS},
snapshots AS (SELECT DISTINCT period, source_file FROM listings),
entities AS (
    SELECT entity, min(period) AS first_period, count(*) AS n_present, sum(ratio) AS ratio_sum
    FROM listings GROUP BY ALL)
SELECT entity, first_period, n_present, count(*) AS n_snapshots,
       ratio_sum / n_present AS mean_present, ratio_sum / count(*) AS mean_overall
FROM entities JOIN snapshots ON period >= first_period
GROUP BY entity, first_period, n_present, ratio_sum
"""


def quarterly_usage_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each entity's usage tier per ladder and quarter, with its previous quarter's tier."""
    return ladders.usage_tiers(dataset.facts(spark, sf_dir))


QUARTERLY_USAGE_TIERS_SQL = f"""
WITH {_LISTINGS},
dated AS (SELECT *, date_trunc('quarter', {sql.MONTH}) AS opening FROM listings),
seasons AS (
    SELECT ladder, opening, count(DISTINCT (period, source_file)) AS n FROM dated GROUP BY ALL),
tiered AS (
    SELECT ladder, opening, entity, sum(ratio) / n / 2 * 100 AS usage_pct,
           CASE WHEN round(usage_pct, 9) >= 20 THEN 'staple'
                WHEN round(usage_pct, 9) >= 5 THEN 'common'
                WHEN round(usage_pct, 9) >= 1 THEN 'niche' ELSE 'rare' END AS tier
    FROM dated JOIN seasons USING (ladder, opening) GROUP BY ladder, opening, entity, n)
SELECT now.ladder, strftime(now.opening, '%Y-Q') || quarter(now.opening) AS quarter, now.entity,
       now.usage_pct, now.tier, past.tier AS previous_tier
FROM tiered now LEFT JOIN tiered past
    ON past.ladder = now.ladder AND past.entity = now.entity
   AND past.opening = now.opening - INTERVAL 3 MONTH
"""


def usage_by_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each entity's usage at the highest and lowest rating cutoffs."""
    return ladders.usage_by_rating(dataset.facts(spark, sf_dir))


USAGE_BY_RATING_SQL = f"""
WITH {_LISTINGS},
named AS (
    SELECT *, regexp_extract(ladder, '(?s)^(.*)-([0-9]{{1,9}})$', ['name', 'cutoff']) AS part
    FROM listings),
means AS (
    SELECT part.name AS competition, part.cutoff::INT AS cutoff, period, entity,
           avg(ratio) / 2 * 100 AS pct
    FROM named WHERE part.cutoff <> '' GROUP BY ALL),
sides AS (
    SELECT *, min(cutoff) OVER month AS lowest, max(cutoff) OVER month AS highest
    FROM means WINDOW month AS (PARTITION BY competition, period) QUALIFY lowest < highest)
SELECT entity, count(*) AS n_comparisons, avg(coalesce(field.pct, 0)) AS field_pct,
       avg(coalesce(top.pct, 0)) AS top_pct, top_pct - field_pct AS difference
FROM (FROM sides WHERE cutoff = lowest) field
    FULL JOIN (FROM sides WHERE cutoff = highest) top USING (competition, period, entity)
GROUP BY entity
"""


def ladder_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count snapshots and battles per ladder and year, with subtotals and a grand total."""
    return ladders.ladder_activity(dataset.facts(spark, sf_dir))


LADDER_ACTIVITY_SQL = f"""
SELECT ladder, year, count(*) AS n_snapshots, count(battles) AS n_counted,
       sum(battles)::BIGINT AS n_battles
FROM (SELECT {sql.LADDER} AS ladder, period[1:4]::INT AS year,
             try_cast(round(max(raw_count / nullif(usage_ratio, 0))) AS BIGINT) AS battles
      FROM usage_facts WHERE {sql.is_month()} GROUP BY source_file, period)
GROUP BY CUBE (ladder, year) HAVING count(*) > 0
"""
