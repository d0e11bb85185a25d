"""Compare the predefined queries with their reference SQL statements."""

import inspect

import pytest

from ladderlens.plans import (
    attributes,
    browse,
    documents,
    estimates,
    graph,
    ingest,
    maintenance,
    requests,
    streams,
    trends,
    usage,
)
from tests.helpers import assert_matches_sql

MODULES = [ingest, documents, maintenance, browse, usage, attributes, trends, requests]
MODULES += [graph, estimates, streams]

QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STATEMENTS = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}

# These have no SQL equivalent. Their own test modules use brute force or held-out data instead.
WITHOUT_SQL = {
    "approx_distinct_builds",
    "approx_heavy_spreads",
    "approx_usage_quantiles",
    "moveset_clusters",
    "suggest_entity_names",
    "team_archetypes",
    "teammate_influence",
    "teammate_recommendations",
    "unusual_snapshot_scores",
    "usage_forecast",
}
ORDERED = {
    *(
        "rows_per_period",
        "first_periods",
        "total_usage",
        "total_usage_in_range",
        "usage_trend",
    ),
    *(
        "teammate_totals",
        "item_totals",
        "move_totals",
        "nature_totals",
        "spread_totals",
    ),
    *("top_n", "top_usage_pct", "top_usage_pct_in_range", "top_teammates", "top_items"),
    *("top_moves", "move_history", "move_history_series", "team_cores_of_three"),
}


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - STATEMENTS.keys() == WITHOUT_SQL


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward_data", "small_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, data, name):
    folder = request.getfixturevalue(data)
    assert_matches_sql(
        QUERIES[name](spark, folder), folder, STATEMENTS[name], name in ORDERED
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_fact_names",
        "dedupe_fact_table",
        "merge_snapshot_revisions",
        "requested_attribute_rankings",
        "requested_usage_rankings",
        "stream_move_histories",
        "teammate_synergy",
    ],
)
def test_query_matches_reference_sql_above_broadcast_threshold(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("ladderlens.operators.joins.BROADCAST_BYTES", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, STATEMENTS[name]
    )


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL - {"approx_distinct_builds"}))
def test_estimates_return_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
