"""Test skew-handling operators against plain Python reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ladderlens.operators import questions
from ladderlens.operators.joins import lookup_join, repartition_with_salt, salted_join
from ladderlens.operators.ranking import (
    ranking_order,
    with_running_total,
    top_n_per_group,
)
from ladderlens.operators.requests import answer_usage_rankings
from ladderlens.sources.scratch import cached
from tests.helpers import (
    assert_rows,
    executed_plan,
    fact,
    make_facts,
    make_df,
    collect_rows,
)

# Skewed data: one period holds most rows, and many counts are tied.
ROWS = [
    (
        "hot" if index % 5 else f"cold{index % 7}",
        f"E{index:04}",
        random.Random(index).randrange(9),
    )
    for index in range(2000)
]


@pytest.fixture(scope="module")
def rows(spark):
    facts = make_facts(
        spark, *(fact(entity, period, raw_count=n) for period, entity, n in ROWS)
    )
    return facts.select("period", "entity", "raw_count").repartition(5)


def expected_groups():
    ordered = sorted(ROWS, key=lambda row: (row[0], -row[2], row[1]))
    return [
        list(group) for _, group in itertools.groupby(ordered, key=lambda row: row[0])
    ]


def test_running_total_accumulates_across_partitions(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order = ranking_order("raw_count", "entity")
    totals = with_running_total(rows, ["period"], order, F.col("raw_count"), "total")
    assert len(totals.inputFiles()) == 8
    expected = [
        (*row, total)
        for group in expected_groups()
        for row, total in zip(group, itertools.accumulate(row[2] for row in group))
    ]
    assert_rows(totals, expected)


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_with_small_and_large_n(rows, configure, n):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    top_n_df = top_n_per_group(
        rows, ["period"], ranking_order("raw_count", "entity"), n
    )
    expected = [
        (*row, rank)
        for group in expected_groups()
        for rank, row in enumerate(group[:n], 1)
    ]
    assert dict(top_n_df.dtypes)["rank"] == "int"
    assert_rows(top_n_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    labels = make_facts(
        spark, fact("a", "hot"), fact("b", "hot"), fact("c", "cold1"), fact("d", "x")
    )
    lookup = labels.select("period", F.col("entity").alias("label"))
    salted = salted_join(rows, lookup, ["period"], how, spread_by="entity")
    assert_rows(salted, collect_rows(rows.join(lookup, "period", how)))


def test_salted_join_distributes_hot_key_across_tasks(rows, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined = salted_join(
        rows, rows.groupBy("period").count(), ["period"], spread_by="entity"
    )
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n")
    )
    assert max(n for (n,) in collect_rows(partition_counts, "n")) < len(ROWS) / 2


def test_aqe_splits_partitions_still_skewed_after_salting(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        }
    )
    key = F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(-1)
    df = spark.range(100_000, numPartitions=8).withColumn("key", key)
    joined = salted_join(df, df.groupBy("key").count(), ["key"], spread_by="id")
    assert "skew=true" in executed_plan(joined.agg(F.sum(F.col("id") * F.col("count"))))


def test_salted_join_does_not_reshuffle_presalted_input(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    with cached(repartition_with_salt(df, ["key"], spread_by="id")) as presalted_df:
        joined = salted_join(
            presalted_df, spark.range(2).toDF("key"), ["key"], spread_by="id"
        )
        assert joined.count() == 67
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQ")
            == 1
        )


@pytest.mark.parametrize(
    ("threshold", "limit", "is_broadcast"),
    [("1", 100, False), ("1", 10_000, True), ("-1", 10_000, False)],
)
def test_lookup_is_broadcast_only_when_small_and_broadcast_is_enabled(
    rows, configure, monkeypatch, threshold, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr("ladderlens.operators.joins.BROADCAST_BYTES", limit)
    joined = lookup_join(
        rows, rows.groupBy("period").count(), ["period"], spread_by="entity"
    )
    assert ("Broadcast" in executed_plan(joined)) == is_broadcast
    assert joined.count() == len(ROWS)


@pytest.mark.parametrize("n_periods", [1, 8, 11])
def test_usage_rankings_are_exact_for_every_period_range(spark, n_periods):
    ratios = {f"2024-{month:02}": 2.0**-month for month in range(1, n_periods + 1)}
    # A prefix sum including this value would lose all later values to floating-point rounding.
    ratios["2024-01"] = 1e18
    ranges = list(itertools.combinations_with_replacement(ratios, 2))
    requests = [
        {
            "request_id": index,
            "kind": "top_usage",
            "start_period": start,
            "end_period": end,
        }
        for index, (start, end) in enumerate(ranges)
    ]
    facts = make_facts(
        spark, *(fact("A", period, usage_ratio=r) for period, r in ratios.items())
    )
    expected = []
    for index, (start, end) in enumerate(ranges):
        ratios_in_range = [
            ratio for period, ratio in ratios.items() if start <= period <= end
        ]
        expected.append(
            (index, 1, "A", sum(ratios_in_range) / len(ratios_in_range) * 50)
        )
    assert_rows(
        answer_usage_rankings(make_df(spark, "report_requests", requests), facts),
        expected,
    )


def make_usage_requests(spark, *request_specs):
    rows = [
        {"request_id": index, "kind": "top_usage", "start_period": start, "top_n": n}
        for index, (start, n) in enumerate(request_specs)
    ]
    return make_df(spark, "report_requests", rows)


def test_unbounded_request_does_not_increase_rows_ranked_for_other_requests(
    spark, monkeypatch
):
    input_counts_by_limit = {}

    def top_n_spy(df, group, order, n):
        input_counts_by_limit[n] = df.count()
        return top_n_per_group(df, group, order, n)

    monkeypatch.setattr(questions, "top_n_per_group", top_n_spy)
    periods = ["2024-01", "2024-02", "2024-03"]
    rows = [
        fact(f"E{i}", period, usage_ratio=i / 1000)
        for i in range(1500)
        for period in periods
    ]
    requests = make_usage_requests(spark, (None, 3), ("2024-02", 2**31 - 1))
    rankings = answer_usage_rankings(requests, make_facts(spark, *rows))
    assert_rows(rankings.groupBy("request_id").count(), [(0, 3), (1, 1500)])
    assert input_counts_by_limit == {questions.SHALLOW: 3, questions.BOTTOMLESS: 1500}


def test_entity_can_rank_first_in_range_without_ranking_first_in_any_block(spark):
    ratios = {
        "Early": [0.9, 0.9, 0.0],
        "Late": [0.0, 0.0, 0.9],
        "Steady": [0.7, 0.7, 0.7],
    }
    rows = [
        fact(entity, f"2024-0{month}", usage_ratio=ratio)
        for entity, monthly_ratios in ratios.items()
        for month, ratio in enumerate(monthly_ratios, 1)
    ]
    rankings = answer_usage_rankings(
        make_usage_requests(spark, (None, 1)), make_facts(spark, *rows)
    )
    assert_rows(rankings, [(0, 1, "Steady", 35.0)])
