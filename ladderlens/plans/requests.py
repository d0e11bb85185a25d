"""Batch queries over the report requests table."""

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators import requests, spelling
from ladderlens.plans import dataset, sql


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return dataset.read_requests(spark, sf_dir), dataset.facts(spark, sf_dir)


def normalize_move_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise each requested move name to a key, and flag whether it is in the fact table."""
    return requests.resolve_move_names(*_inputs(spark, sf_dir))


NORMALIZE_MOVE_NAME_SQL = f"""
SELECT *, coalesce(move_key IN (SELECT name FROM {sql.entries("moves")}), false) AS is_known
FROM (SELECT request_id, subject, {sql.normalize_name("subject")} AS move_key
      FROM report_requests WHERE kind = 'move_history')
"""


def requested_move_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total weight per period for each requested move."""
    return requests.answer_move_histories(*_inputs(spark, sf_dir))


REQUESTED_MOVE_HISTORIES_SQL = f"""
SELECT request_id, period, sum(weight) AS total_weight
FROM report_requests JOIN {sql.entries("moves")} ON name = {sql.normalize_name("subject")}
WHERE kind = 'move_history' GROUP BY ALL
"""


def requested_usage_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly usage for the entities listed in each request."""
    return requests.answer_usage_trends(*_inputs(spark, sf_dir))


REQUESTED_USAGE_TRENDS_SQL = f"""
SELECT request_id, entity, period, {sql.MONTH} AS month, {sql.MEAN_PCT} AS usage_pct
FROM (SELECT *, unnest(list_distinct(entities)) AS entity
      FROM report_requests WHERE kind = 'usage_trend')
    JOIN usage_facts USING (entity)
WHERE period BETWEEN coalesce(start_period, '2014-11') AND coalesce(end_period, '2025-10')
GROUP BY ALL
"""


def requested_attribute_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top teammates, items, moves, natures or spreads for each requested entity."""
    return requests.answer_attribute_rankings(*_inputs(spark, sf_dir))


REQUESTED_ATTRIBUTE_RANKINGS_SQL = f"""
SELECT request_id, rank, name, total_weight
FROM report_requests JOIN {sql.RANKED_NAMES} ON entity = subject AND attribute = kind
WHERE kind <> 'abilities' AND rank <= coalesce(top_n, 10)
"""


def requested_usage_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top entities by usage within each request's period range."""
    return requests.answer_usage_rankings(*_inputs(spark, sf_dir))


REQUESTED_USAGE_RANKINGS_SQL = f"""
WITH means AS (
    SELECT request_id, top_n, entity, {sql.MEAN_PCT} AS usage_pct
    FROM report_requests JOIN usage_facts
        ON period BETWEEN coalesce(start_period, period) AND coalesce(end_period, period)
    WHERE kind = 'top_usage' GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY {sql.USAGE_RANKING_ORDER})::INT AS rank,
       entity, usage_pct
FROM means QUALIFY rank <= coalesce(top_n, 20)
"""


def suggest_entity_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the closest matching entity for each requested name missing from the fact table."""
    return spelling.suggest_entity_names(*_inputs(spark, sf_dir))
