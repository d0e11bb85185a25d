"""Compare sketch-based estimates with exact results."""

import math

import pytest

from ladderlens.operators import sketches
from ladderlens.plans import estimates, sql
from tests.helpers import fact, make_facts, collect_rows, run_sql, arrow_to_tuples

DATA_SETS = ["awkward_data", "medium_data", "empty_data"]


@pytest.mark.parametrize("data", DATA_SETS)
def test_distinct_counts_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = (
        f"SELECT period, {sql.is_month()}, entity, map_keys(spreads) FROM usage_facts"
    )
    rows_by_group = {("all", "all"): []}
    for period, is_month, *row in arrow_to_tuples(run_sql(folder, statement)):
        for label in [("all", "all"), ("period", period), ("year", period[:4])][
            : 2 + is_month
        ]:
            rows_by_group.setdefault(label, []).append(row)

    result = collect_rows(estimates.approx_distinct_builds(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(rows_by_group)
    for level, label, n_rows, n_entities, n_spreads in result:
        rows = rows_by_group[level, label]
        assert n_rows == len(rows)
        assert n_entities == pytest.approx(
            len({entity for entity, _ in rows}), rel=0.05
        )
        spreads = {key for _, keys in rows for key in keys or ()}
        assert n_spreads == pytest.approx(len(spreads), rel=0.05)


@pytest.mark.parametrize("data", DATA_SETS)
def test_quantiles_are_observed_values_within_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = """SELECT entity, list(usage_ratio ORDER BY usage_ratio)
                   FROM usage_facts WHERE usage_ratio IS NOT NULL GROUP BY entity"""
    ratios = dict(arrow_to_tuples(run_sql(folder, statement)))

    result = collect_rows(estimates.approx_usage_quantiles(spark, folder))
    assert sorted(row[0] for row in result) == sorted(ratios)
    for entity, n, *quantiles in result:
        assert n == len(ratios[entity])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in ratios[entity][min_rank - 1 : max_rank]


def assert_heavy_hitters(estimated_shares, weights, min_share, max_error):
    total_weight = sum(weights.values())
    shares = {spread: weight / total_weight for spread, weight in weights.items()}
    assert {
        spread for spread, share in shares.items() if share >= min_share
    } <= estimated_shares.keys()
    for spread, estimate in estimated_shares.items():
        assert shares[spread] >= min_share - max_error
        assert shares[spread] - max_error <= estimate <= shares[spread] + 1e-12


@pytest.mark.parametrize("data", DATA_SETS)
def test_heavy_hitter_shares_are_within_error_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = f"""SELECT name, sum(weight) FROM {sql.entries("spreads")}
                    WHERE weight > 0 GROUP BY name"""
    weights = dict(arrow_to_tuples(run_sql(folder, statement)))
    estimated_shares = dict(collect_rows(estimates.approx_heavy_spreads(spark, folder)))
    assert_heavy_hitters(estimated_shares, weights, 0.001, 0.0001)


def test_finds_heavy_hitter_with_low_row_weights_in_long_tailed_data(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    maps = [
        {"": 1.0, **{f"{row}:{i}": 1.0 + i for i in range(5)}} for row in range(400)
    ]
    facts = make_facts(
        spark, *(fact("A", spreads=spreads) for spreads in maps)
    ).repartition(3)
    estimated_shares = dict(
        collect_rows(
            sketches.approx_heavy_spreads(facts, min_share=0.06, max_error=0.03)
        )
    )
    weights = {key: weight for spreads in maps for key, weight in spreads.items()} | {
        "": 400.0
    }
    assert estimated_shares.keys() == {""}
    assert_heavy_hitters(estimated_shares, weights, 0.06, 0.03)
