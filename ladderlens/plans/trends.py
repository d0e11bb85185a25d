"""Month-over-month trends in entity usage."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators import trends
from ladderlens.plans import dataset, sql

_MONTHLY = f"""(
    SELECT entity, period, {sql.month_number()} AS month, {sql.MEAN_PCT} AS usage_pct
    FROM usage_facts WHERE {sql.is_month()} GROUP BY ALL)"""


def monthly_usage_leaderboard(
    spark: SparkSession, sf_dir: str, n: int = 20
) -> DataFrame:
    """Return each month's top ``n`` entities by usage, with their previous month's rank."""
    return trends.monthly_leaderboard(dataset.facts(spark, sf_dir), n)


MONTHLY_USAGE_LEADERBOARD_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY {sql.USAGE_RANKING_ORDER})::INT AS rank
    FROM {_MONTHLY} WHERE usage_pct IS NOT NULL)
SELECT now.period, now.rank, now.entity, now.usage_pct, past.rank AS previous_rank
FROM ranked now LEFT JOIN ranked past ON past.entity = now.entity AND past.month = now.month - 1
WHERE now.rank <= 20
"""


def usage_movers(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Return the entities with the largest usage increases and decreases in each month."""
    return trends.usage_movers(dataset.facts(spark, sf_dir), n)


USAGE_MOVERS_SQL = f"""
WITH changes AS (
    SELECT now.period, now.entity, now.usage_pct, now.usage_pct - past.usage_pct AS change,
           CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
    FROM {_MONTHLY} now JOIN {_MONTHLY} past
        ON past.entity = now.entity AND past.month = now.month - 1)
SELECT period, direction,
       row_number() OVER (
           PARTITION BY period, direction ORDER BY abs(round(change, 9)) DESC, entity)::INT AS rank,
       entity, usage_pct, change
FROM changes WHERE round(change, 9) <> 0 QUALIFY rank <= 10
"""


def entity_lifespans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each entity's first and last period, longest monthly streak and peak usage."""
    return trends.entity_lifespans(dataset.facts(spark, sf_dir))


ENTITY_LIFESPANS_SQL = f"""
WITH months AS (
    SELECT *, month - row_number() OVER (PARTITION BY entity ORDER BY month) AS run
    FROM {_MONTHLY}),
spans AS (
    SELECT entity, min(first_period) AS first_period, max(last_period) AS last_period,
           sum(n)::INT AS n_months, max(n)::INT AS longest_run
    FROM (SELECT entity, run, min(period) AS first_period, max(period) AS last_period, count(*) AS n
          FROM months GROUP BY ALL)
    GROUP BY ALL),
peaks AS (
    SELECT entity, period AS peak_period, usage_pct AS peak_pct
    FROM months WHERE usage_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY round(usage_pct, 9) DESC, period) = 1)
FROM spans LEFT JOIN peaks USING (entity)
"""


def usage_diversity_and_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each month's usage diversity and distribution shift from the previous month."""
    return trends.diversity_and_shift(dataset.facts(spark, sf_dir))


USAGE_DIVERSITY_AND_SHIFT_SQL = f"""
WITH shares AS (
    SELECT entity, period, {sql.month_number()} AS month,
           sum(raw_count) / sum(sum(raw_count)) OVER (PARTITION BY period) AS share,
           row_number() OVER (PARTITION BY period ORDER BY sum(raw_count) DESC) AS place
    FROM usage_facts WHERE raw_count > 0 AND {sql.is_month()} GROUP BY entity, period),
past AS (SELECT entity, month + 1 AS month, share AS past_share FROM shares),
shifts AS (
    SELECT month, sum(abs(coalesce(share, 0) - coalesce(past_share, 0))) / 2 AS shift
    FROM shares FULL JOIN past USING (entity, month) GROUP BY ALL HAVING count(past_share) > 0)
SELECT period, count(*) AS n_entities, sum(share) FILTER (place <= 20) AS top_20_share,
       1 / sum(share * share) AS effective_entities, any_value(shift) AS shift
FROM shares LEFT JOIN shifts USING (month) GROUP BY period
"""
