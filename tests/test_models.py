"""Validate the models against brute-force results, held-out months and injected anomalies."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ladderlens.functions.periods import month_label, month_number
from ladderlens.models import partners, similarity
from ladderlens.models.forecast import _with_history, forecast_usage
from ladderlens.models.outliers import OUTLIER_THRESHOLD, unusual_snapshots
from ladderlens.models.roles import moveset_clusters
from ladderlens.models.similarity import similar_movesets
from ladderlens.operators.selection import filter_valid_months
from ladderlens.operators.trends import monthly_usage
from ladderlens.plans import dataset, estimates, sql
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    fact,
    make_facts,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)


@pytest.mark.parametrize(
    ("data", "tile_size"), [("awkward_data", 4), ("medium_data", 60)]
)
def test_multilevel_neighbour_search_is_exact(
    spark, request, monkeypatch, data, tile_size
):
    monkeypatch.setattr(similarity, "BRANCHES", 3)
    monkeypatch.setattr(similarity, "SEEKERS_AT_ONCE", 50)
    folder = request.getfixturevalue(data)
    neighbours = similar_movesets(dataset.facts(spark, folder), tile_size=tile_size)
    assert_matches_sql(neighbours, folder, estimates.SIMILAR_MOVESETS_SQL)


def test_neighbours_require_shared_move_and_break_ties_by_name(spark):
    proportional_rows = [
        fact(f"Twin{scale}", moves={"a": 3.0 * scale, "b": 4.0 * scale})
        for scale in range(1, 5)
    ]
    other_rows = [
        fact("Faint", moves={"b": 1e-12, "c": 1.0}),
        fact("Alone", moves={"d": 1.0, "": 5.0, "a": -1.0}),
        fact("Idle", moves={"": 5.0, "a": 0.0, "b": None}),
    ]
    neighbours = similar_movesets(
        make_facts(spark, *proportional_rows, *other_rows), n=2, tile_size=2
    )
    expected = {
        "Twin1": "23",
        "Twin2": "13",
        "Twin3": "12",
        "Twin4": "12",
        "Faint": "12",
    }
    assert_rows(
        collect_rows(neighbours, "entity", "rank", "neighbour"),
        [
            (entity, rank, f"Twin{suffix}")
            for entity, suffixes in expected.items()
            for rank, suffix in enumerate(suffixes, 1)
        ],
    )


def test_includes_neighbours_whose_similarity_rounds_to_zero(spark):
    rows = [fact(f"E{i}", moves={"shared": 1, f"own{i}": 1e5}) for i in range(7)]
    neighbours = similar_movesets(
        make_facts(spark, *rows, fact("Apart", moves={"own": 1}))
    )
    expected = [
        (f"E{i}", f"E{j}") for i in range(7) for j in [*range(i), *range(i + 1, 7)][:5]
    ]
    assert_rows(neighbours.select("entity", "neighbour"), expected)


@pytest.mark.parametrize("blur", [0, 0.1])
def test_comparisons_scale_linearly_with_entity_count(spark, monkeypatch, blur):
    comparison_counts = Counter()
    best_matches = similarity._best_matches

    def count_and_match(queries, candidates, tile, n):
        comparison_counts[size] += (
            queries.select(*tile).join(candidates.select(*tile), tile).count()
        )
        return best_matches(queries, candidates, tile, n)

    monkeypatch.setattr(similarity, "_best_matches", count_and_match)
    rng = np.random.default_rng(0)
    for size in (500, 2000):
        # One move has the same weight for every entity. Without noise (blur=0) all movesets are
        # identical; with noise they form clusters of 25.
        cluster_ids = [index % (size // 25) if blur else 0 for index in range(size)]
        movesets = [
            {"all": 1.2, f"a{c}": 1 + blur * rng.random(), f"b{c}": 0.9}
            for c in cluster_ids
        ]
        facts = make_facts(
            spark, *(fact(f"E{i}", moves=moves) for i, moves in enumerate(movesets))
        )
        assert similar_movesets(facts).count() == 5 * size
    assert comparison_counts[2000] <= 4.5 * comparison_counts[500]


def test_similarity_is_scale_invariant(spark):
    scales = {"Huge": 1e200, "Tiny": 1e-200}
    rows = [
        fact(name, moves={"a": 3 * scale, "b": 4 * scale})
        for name, scale in scales.items()
    ]
    neighbours = similar_movesets(make_facts(spark, *rows))
    assert_rows(neighbours, [("Huge", 1, "Tiny", 1.0), ("Tiny", 1, "Huge", 1.0)])


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_clustering_converges_to_compact_clusters(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = f"SELECT * FROM {sql.entries('moves')} WHERE weight > 0 AND name <> ''"
    entries = run_sql(folder, statement).to_pandas()
    weights = entries.pivot_table(
        "weight", "entity", "name", aggfunc="sum", fill_value=0
    )
    vectors = weights.to_numpy() / np.linalg.norm(weights, axis=1, keepdims=True)

    result = estimates.moveset_clusters(spark, folder).toPandas().set_index("entity")
    assert sorted(result.index) == sorted(weights.index)
    result = result.loc[weights.index]
    labels = result["cluster"].to_numpy()
    assert set(labels) == set(range(8))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(8)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert result["n_moves"].tolist() == (vectors > 0).sum(axis=1).tolist()
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("names", ["A", "ABC"])
def test_clustering_handles_fewer_movesets_than_clusters(spark, names):
    result = moveset_clusters(
        make_facts(spark, *(fact(name, moves={"jab": 2.0}) for name in names))
    )
    assert_rows(result, [(name, 1, 0, 0.0) for name in names])


def test_clustering_raises_when_not_converged(spark, small_data):
    with pytest.raises(RuntimeError, match="did not settle"):
        moveset_clusters(dataset.facts(spark, small_data), attempts=1, max_iterations=1)


def test_forecast_beats_naive_baseline_on_held_out_months(spark, medium_data):
    result = estimates.usage_forecast(spark, medium_data).toPandas()
    errors = result[["predicted_pct", "previous_pct"]].sub(result["actual_pct"], axis=0)
    rmse = (errors**2).mean() ** 0.5
    assert len(result) >= 150
    assert rmse["predicted_pct"] < 0.95 * rmse["previous_pct"]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_forecast_covers_every_month_with_previous_month_data(spark, request, data):
    folder = request.getfixturevalue(data)
    statement = f"""
        WITH months AS (
            SELECT entity, period, {sql.month_number()} AS month, {sql.MEAN_PCT} AS pct
            FROM usage_facts WHERE usage_ratio IS NOT NULL AND {sql.is_month()} GROUP BY ALL)
        SELECT now.entity, now.period, past.pct AS previous_pct, now.pct AS actual_pct
        FROM months now JOIN months past ON past.entity = now.entity AND past.month = now.month - 1
        WHERE now.period >= '2025-01'"""
    result = estimates.usage_forecast(spark, folder)
    assert_matches_sql(result.drop("predicted_pct"), folder, statement)
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in collect_rows(result, "predicted_pct")
    )


def test_forecast_has_no_leakage_from_target_or_later_months(spark, medium_data):
    facts = dataset.facts(spark, medium_data)
    factor = F.when(F.col("period") >= "2025-03", 0.1).otherwise(1.0)
    perturbed_facts = facts.withColumn("usage_ratio", F.col("usage_ratio") * factor)

    def collect_early_forecasts(df):
        early_forecasts = forecast_usage(df, "2025-01").where("period <= '2025-03'")
        return collect_rows(early_forecasts, "entity", "period", "predicted_pct")

    assert_rows(
        collect_early_forecasts(perturbed_facts), collect_early_forecasts(facts)
    )


def test_forecast_falls_back_to_previous_month_without_training_data(spark):
    rows = fact("A", "2024-12", usage_ratio=0.5), fact("A", "2025-01", usage_ratio=1)
    facts = make_facts(spark, *rows)
    assert_rows(forecast_usage(facts, "2025-01"), [("A", "2025-01", 25.0, 50.0, 25.0)])


def make_usage_series(entity, *percentages):
    """Build one fact per usage percentage, for consecutive months ending in 2025-01."""
    months = [
        f"{year}-{month:02}" for year in range(2015, 2025) for month in range(1, 13)
    ]
    periods = [*months, "2025-01"][-len(percentages) :]
    return [
        fact(entity, period, usage_ratio=pct / 50)
        for period, pct in zip(periods, percentages)
    ]


def test_forecast_fits_single_example_and_is_not_capped(spark):
    forecast = forecast_usage(
        make_facts(spark, *make_usage_series("A", 200, 230, 260)), "2025-01"
    )
    assert_rows(forecast, [("A", "2025-01", 230.0, 260.0, 260.0)])


def test_history_decays_across_gaps_and_weights_months_by_snapshot_count(spark):
    months = [("2024-01", 0.8), ("2024-01", 0.8), ("2024-04", 0.2), ("2024-05", 1.0)]
    facts = make_facts(
        spark, *(fact("A", period, usage_ratio=ratio) for period, ratio in months)
    )
    history = _with_history(monthly_usage(facts)).select(
        "period", "past.fast.*", "past.slow.*"
    )
    assert_rows(history, [("2024-05", 20.0, 1.25, 68.32, 2.458)])


def test_forecast_uses_full_history_and_is_robust_to_an_outlier(spark, small_data):
    def collect_forecasts(*rows):
        facts = dataset.facts(spark, small_data).union(make_facts(spark, *rows))
        first_month = forecast_usage(facts, "2025-01").where("period = '2025-01'")
        return dict(collect_rows(first_month, "entity", "predicted_pct"))

    baseline_rows = make_usage_series("Steady", *[10] * 30) + make_usage_series(
        "Fallen", 90, *[10] * 29
    )
    baseline = collect_forecasts(*baseline_rows)
    assert baseline["Steady"] != pytest.approx(baseline["Fallen"])
    with_outlier = collect_forecasts(
        *baseline_rows, *make_usage_series("Damaged", 10, 10, 1e9, 10, 10, 10)
    )
    assert with_outlier["Steady"] == pytest.approx(baseline["Steady"], rel=0.2)


def links_by_era(folder):
    """Return pre-2025 teammate weights by entity and the held-out pairs from 2025 onwards."""
    statement = f"""
        SELECT period < '2025-01', entity, name, sum(weight) FROM {sql.entries("teammates")}
        WHERE weight > 0 AND entity <> name AND entity <> '' AND name <> '' GROUP BY ALL"""
    train_links, test_pairs = {}, set()
    for is_train, entity, teammate, weight in arrow_to_tuples(
        run_sql(folder, statement)
    ):
        if is_train:
            train_links.setdefault(entity, Counter())[teammate] = weight
        else:
            test_pairs.add((entity, teammate))
    return train_links, test_pairs


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_recommendations_match_brute_force_scoring(spark, request, data):
    folder = request.getfixturevalue(data)
    train_links, test_pairs = links_by_era(folder)
    in_weights = sum(train_links.values(), Counter())
    in_degrees = Counter(name for links in train_links.values() for name in links)

    def most_distinctive_teammate(links):
        def kl_contribution(name):
            share = links[name] / links.total()
            return round(
                share * math.log(share / (in_weights[name] / in_weights.total())), 9
            )

        return max(sorted(links), key=kl_contribution)

    group_keys = {
        entity: most_distinctive_teammate(links)
        for entity, links in train_links.items()
    }
    expected = []
    for entity, links in train_links.items():
        members = [
            train_links[other]
            for other in train_links
            if group_keys[other] == group_keys[entity]
        ]
        votes = {
            name: sum(name in member for member in members)
            + partners.PRIOR_MEMBERS * (in_degrees[name] / len(train_links))
            for name in sorted({*train_links, *in_weights} - {entity, *links})
        }
        for rank, name in enumerate(sorted(votes, key=votes.get, reverse=True)[:5], 1):
            score = votes[name] / (len(members) + partners.PRIOR_MEMBERS)
            expected.append((entity, rank, name, score, (entity, name) in test_pairs))
    assert_rows(estimates.teammate_recommendations(spark, folder), expected)


def test_candidates_include_entities_without_incoming_links(spark):
    facts = make_facts(
        spark, fact("A", teammates={"C": 1}), fact("B", teammates={"C": 1})
    )
    recommendations = partners.recommend_and_evaluate(facts, "2025-01")
    assert_rows(recommendations, [("A", 1, "B", 0.0, False), ("B", 1, "A", 0.0, False)])


def test_recommendation_precision_beats_random_baseline(spark, medium_data):
    train_links, test_pairs = links_by_era(medium_data)
    names = set(train_links).union(*train_links.values())
    candidates = [
        (entity, name)
        for entity in train_links
        for name in names - {entity, *train_links[entity]}
    ]
    random_precision = np.mean([pair in test_pairs for pair in candidates])
    confirmed = collect_rows(
        estimates.teammate_recommendations(spark, medium_data), "confirmed"
    )
    assert np.mean(confirmed) >= 10 * random_precision


def test_flags_only_snapshots_with_injected_anomalies(spark):
    rng = np.random.default_rng(5)

    def make_file_rows(name, period, entity_prefix, **overrides):
        counts = {
            f"{entity_prefix}{index}": int(rng.integers(40, 80)) for index in range(12)
        }
        rows = [
            fact(
                entity,
                period,
                raw_count=count,
                usage_ratio=count / 100,
                moves={"jab": 1.0},
            )
            | {"source_file": name}
            for entity, count in counts.items()
        ]
        return [row | overrides for row in rows[:8]] + rows[8:]

    rows = [
        row
        for period, entity_prefix in (("2020-01", "Old"), ("2024-01", "New"))
        for ladder in range(15)
        for row in make_file_rows(f"{period}_{ladder}", period, entity_prefix)
    ]
    rows += make_file_rows("only file of its month", "2022-01", "New")
    rows += make_file_rows("unlike_month", "2024-01", "Old")
    rows += make_file_rows("bad_period", "2024-1", "New")
    rows += make_file_rows("missing_values", "2024-01", "New", moves=None)
    rows += make_file_rows(
        "impossible_ratios", "2021-01", "New", raw_count=900, usage_ratio=9.0
    )
    rows += make_file_rows(
        "mixed_battles", "2024-01", "New", raw_count=6000, usage_ratio=0.6
    )
    rows += make_file_rows("repeated_rows", "2024-01", "New") * 2

    scores = unusual_snapshots(make_facts(spark, *rows))
    assert scores.count() == 37
    anomalies = ["unlike_month", "bad_period", "missing_values", "impossible_ratios"]
    anomalies += ["mixed_battles", "repeated_rows"]
    outliers = collect_rows(scores.where("is_unusual"), "source_file", "reason")
    assert_rows(outliers, [(name, name) for name in anomalies])


def test_files_shifted_by_years_have_higher_month_outlier_scores(spark, medium_data):
    facts = filter_valid_months(dataset.facts(spark, medium_data))
    first, last = facts.agg(
        F.min(month_number("period")), F.max(month_number("period"))
    ).first()
    span = last - first + 1
    is_moved = F.pmod(F.hash("source_file"), F.lit(20)) == 0
    shift = 24 + F.pmod(F.xxhash64("source_file"), F.lit(span - 48))
    shifted_period = month_label(
        first + (month_number("period") - first + shift) % span
    )
    shifted_facts = facts.withColumn(
        "period", F.when(is_moved, shifted_period).otherwise(F.col("period"))
    )

    scores = (
        unusual_snapshots(shifted_facts).withColumn("is_moved", is_moved).toPandas()
    )
    baseline_scores, shifted_scores = (
        group.to_numpy() for _, group in scores.groupby("is_moved")["unlike_month"]
    )
    assert (shifted_scores[:, None] > baseline_scores).mean() >= 0.9
    assert (baseline_scores >= OUTLIER_THRESHOLD).mean() <= 0.02


def test_every_stored_file_gets_a_finite_score(spark, awkward_data):
    scores = estimates.unusual_snapshot_scores(spark, awkward_data)
    statement = (
        "SELECT source_file, period, count(*) AS n_rows FROM usage_facts GROUP BY ALL"
    )
    assert_matches_sql(
        scores.select("source_file", "period", "n_rows"), awkward_data, statement
    )
    assert all(0 <= score < math.inf for (score,) in collect_rows(scores, "score"))
