"""Batch processing for a table of report requests.

Requests are heavily duplicated and skewed toward popular subjects. Each distinct query is therefore
computed once from pre-aggregated facts, and the results are joined back to the requests with a
salted join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import normalize_name
from ladderlens.functions.periods import period_to_month
from ladderlens.operators.attributes import (
    REPORTED_ATTRIBUTES,
    weight_desc_order,
    total_weight_agg,
    totals_per_entity,
)
from ladderlens.operators.joins import fits_broadcast, salted_join
from ladderlens.operators.questions import top_n_per_request, rank_to_depth
from ladderlens.operators.ranges import rank_in_ranges
from ladderlens.operators.selection import explode_attribute
from ladderlens.operators.usage import mean_usage_pct

# Defaults for omitted request arguments.
DEFAULT_TOP_ATTRIBUTES = 10
DEFAULT_TOP_ENTITIES = 20
DEFAULT_TREND_START = "2014-11"
DEFAULT_TREND_END = "2025-10"


def resolve_move_names(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolve each ``move_history`` request to a move key and flag whether any fact contains it."""
    known_moves = (
        explode_attribute(facts, "moves")
        .select("move", F.lit(True).alias("is_known"))
        .distinct()
    )
    move_requests = _move_requests(requests)
    return salted_join(
        move_requests, known_moves, ["move"], "left", spread_by="request_id"
    ).select(
        "request_id",
        "subject",
        F.col("move").alias("move_key"),
        F.col("is_known").isNotNull().alias("is_known"),
    )


def answer_move_histories(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """For each ``move_history`` request, return the move's weight in each period it appears in."""
    move_requests = _move_requests(requests)
    entries = _filter_requested_keys(
        move_requests, explode_attribute(facts, "moves"), "move"
    )
    histories = entries.groupBy("move", "period").agg(total_weight_agg())
    return _join_results_to_requests(move_requests, histories, "move").select(
        "request_id", "period", "total_weight"
    )


def answer_usage_trends(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """For each ``usage_trend`` request, return its entities' usage per period within its range."""
    trend_requests = requests.filter(F.col("kind") == "usage_trend").select(
        "request_id",
        F.coalesce("start_period", F.lit(DEFAULT_TREND_START)).alias("start"),
        F.coalesce("end_period", F.lit(DEFAULT_TREND_END)).alias("end"),
        F.explode(F.array_distinct("entities")).alias("entity"),
    )
    usage = (
        _filter_requested_keys(trend_requests, facts, "entity")
        .groupBy("entity", "period")
        .agg(mean_usage_pct())
        .withColumn("month", period_to_month("period"))
    )
    return (
        _join_results_to_requests(trend_requests, usage, "entity")
        .filter(F.col("period").between(F.col("start"), F.col("end")))
        .select("request_id", "entity", "period", "month", "usage_pct")
    )


def answer_attribute_rankings(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the top teammates, items, moves, natures or spreads for each attribute request."""
    query_key = ["entity", "attribute"]
    ranking_requests = _ranking_requests(
        requests, REPORTED_ATTRIBUTES, DEFAULT_TOP_ATTRIBUTES
    ).select(
        "request_id",
        "top_n",
        F.col("subject").alias("entity"),
        F.col("kind").alias("attribute"),
    )
    totals = totals_per_entity(
        _filter_requested_keys(ranking_requests, facts, "entity"), REPORTED_ATTRIBUTES
    )
    depths = ranking_requests.groupBy(*query_key).agg(F.max("top_n").alias("depth"))
    candidates = salted_join(totals, depths, query_key, spread_by="name")
    results = top_n_per_request(
        ranking_requests,
        rank_to_depth(candidates, query_key, weight_desc_order()),
        query_key,
    )
    return results.select("request_id", "rank", "name", "total_weight")


def answer_usage_rankings(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """For each ``top_usage`` request, return the most used entities within its period range."""
    ranking_requests = _ranking_requests(
        requests, ["top_usage"], DEFAULT_TOP_ENTITIES
    ).select("request_id", "top_n", "start_period", "end_period")
    return rank_in_ranges(facts, ranking_requests).select(
        "request_id", "rank", "entity", "usage_pct"
    )


def _move_requests(requests: DataFrame) -> DataFrame:
    filtered = requests.filter(F.col("kind") == "move_history")
    return filtered.select(
        "request_id", "subject", normalize_name("subject").alias("move")
    )


def _ranking_requests(
    requests: DataFrame, kinds: Sequence[str], default_n: int
) -> DataFrame:
    filtered = requests.filter(F.col("kind").isin(*kinds)).fillna({"top_n": default_n})
    return filtered.filter(F.col("top_n") > 0)


def _filter_requested_keys(requests: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter to the requested keys during the scan, if the key set is small enough to broadcast."""
    keys = requests.select(key).distinct()
    return df.join(F.broadcast(keys), key, "left_semi") if fits_broadcast(keys) else df


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, key: str
) -> DataFrame:
    """Join each request to the results for its key, replicating only the requested results."""
    requested_results = salted_join(
        results, requests.select(key).distinct(), [key], spread_by="period"
    )
    return salted_join(requests, requested_results, [key], spread_by="request_id")
