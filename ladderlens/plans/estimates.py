"""Approximate aggregations and ML models over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.models import forecast, outliers, partners, roles, similarity
from ladderlens.operators import sketches
from ladderlens.plans import dataset, sql

TEST_FROM = "2025-01"


def approx_distinct_builds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct entity and spread counts per period, per year and overall."""
    return sketches.approx_distinct_builds(dataset.facts(spark, sf_dir))


def approx_usage_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and range of each entity's usage across snapshots."""
    return sketches.approx_usage_quantiles(dataset.facts(spark, sf_dir))


def approx_heavy_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: spreads that each account for at least 0.1% of the total weight."""
    return sketches.approx_heavy_spreads(dataset.facts(spark, sf_dir))


def similar_movesets(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """Find each entity's ``n`` nearest neighbours by move usage, as possible substitutes."""
    return similarity.similar_movesets(dataset.facts(spark, sf_dir), n)


SIMILAR_MOVESETS_SQL = f"""
WITH vectors AS (
    SELECT entity, name,
           sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY entity)) AS weight
    FROM {sql.entries("moves")} WHERE weight > 0 AND name <> '' GROUP BY entity, name),
cosines AS (
    SELECT own.entity, other.entity AS neighbour, sum(own.weight * other.weight) AS similarity
    FROM vectors own JOIN vectors other ON own.name = other.name AND own.entity <> other.entity
    GROUP BY ALL)
SELECT entity,
       row_number() OVER (
           PARTITION BY entity ORDER BY round(similarity, 9) DESC, neighbour)::INT AS rank,
       neighbour, similarity
FROM cosines QUALIFY rank <= 5
"""


def moveset_clusters(spark: SparkSession, sf_dir: str, k: int = 8) -> DataFrame:
    """Cluster entities into roles by move usage."""
    return roles.moveset_clusters(dataset.facts(spark, sf_dir), k)


def usage_forecast(
    spark: SparkSession, sf_dir: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Return each entity's one-month-ahead usage forecast alongside its actual usage."""
    return forecast.forecast_usage(dataset.facts(spark, sf_dir), test_from)


def teammate_recommendations(
    spark: SparkSession, sf_dir: str, test_from: str = TEST_FROM
) -> DataFrame:
    """Recommend five new teammates per entity and evaluate them against later pairings."""
    return partners.recommend_and_evaluate(dataset.facts(spark, sf_dir), test_from)


def unusual_snapshot_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-file anomaly scores and reasons to help detect misnamed or corrupt files."""
    return outliers.unusual_snapshots(dataset.facts(spark, sf_dir))
