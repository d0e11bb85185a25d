"""Check physical plans for the optimisations that keep queries efficient on large tables."""

import re

import pytest

from ladderlens.operators import attributes, usage
from ladderlens.operators.documents import to_facts
from ladderlens.plans import dataset
from ladderlens.sources.folder import read_folder
from ladderlens.sources.snapshots import read_documents
from ladderlens.sources.table import open_fact_table
from tests.helpers import (
    executed_plan,
    fact,
    make_facts,
    make_snapshot_json,
    write_files,
)
from tests.test_plans import QUERIES


@pytest.fixture
def facts(spark, small_data):
    return dataset.facts(spark, small_data)


def test_top_attribute_uses_column_pruning_and_predicate_pushdown(facts):
    plan = executed_plan(attributes.top_attribute(facts, "Vorrukai", "items"))
    assert "EqualTo(entity,Vorrukai)" in plan
    assert "ReadSchema: struct<entity:string,items:map<string,double>>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_period_range_filter_prunes_partitions(spark, tmp_path):
    table = open_fact_table(spark, str(tmp_path))
    periods = ["2023-12", "2024-01", "2024-01-15", "2024-03"]
    table.append(
        make_facts(spark, *(fact("A", period, raw_count=1) for period in periods))
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name in ("period_key=2023-12", "period_key=2024-03"):
            # Corrupt the file so that any task that opens it fails.
            file.write_bytes(b"not parquet")
    assert usage.total_usage(table.read(), "2024-01", "2024-02").collect() == [("A", 2)]


def test_group_rankings_apply_limit_before_shuffle(facts):
    plan = executed_plan(attributes.top_attributes_per_entity(facts))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_each_attribute_scan_reads_only_its_map_column(facts):
    plan = executed_plan(attributes.top_attributes_per_entity(facts))
    map_columns = re.findall(
        r"ReadSchema: struct<entity:string,(\w+):map<string,double>>", plan
    )
    assert sorted(map_columns) == [
        "abilities",
        "items",
        "moves",
        "spreads",
        "spreads",
        "teammates",
    ]
    assert plan.count("FileScan") == len(map_columns)


def test_ingestion_parses_json_once_without_shuffle_or_python_udfs(spark, tmp_path):
    files = read_folder(
        spark, write_files(tmp_path, {"2024-01_a.json": make_snapshot_json(A=1)})
    )
    plan = executed_plan(
        to_facts(read_documents(files)).filter("entity = 'A' AND raw_count > 0")
    )
    assert plan.count("from_json(StructField(values") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_builds",
        "entity_lifespans",
        "spread_point_profile",
        "table_profile",
        "usage_movers",
        "usage_trend",
    ],
)
def test_fact_table_is_scanned_once(spark, small_data, name):
    assert executed_plan(QUERIES[name](spark, small_data)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "attribute_histories",
        "fact_quality_audit",
        "ladder_usage_leaderboard",
        "monthly_usage_leaderboard",
        "requested_attribute_rankings",
        "requested_move_histories",
        "requested_usage_rankings",
        "requested_usage_trends",
        "similar_movesets",
    ],
)
def test_uses_equi_joins_without_forced_broadcast(spark, small_data, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(QUERIES[name](spark, small_data))
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["requested_move_histories", "requested_usage_trends"])
def test_only_requested_keys_are_aggregated(spark, small_data, name):
    plan = executed_plan(QUERIES[name](spark, small_data))
    assert re.search(
        r"partial_(sum|avg).*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_audit_groups_by_file_and_entity_once(spark, small_data):
    result = QUERIES["fact_quality_audit"](spark, small_data)
    assert not re.search(r"keys=\[source_file#\d+, entity#\d+\]", executed_plan(result))
