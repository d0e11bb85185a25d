"""Small test cases with hand-computed expected results, covering ties, nulls and gaps."""

import json
from datetime import datetime

from ladderlens.graph.links import Graph, synergy
from ladderlens.graph.teams import build_teams
from ladderlens.operators import (
    attributes,
    consistency,
    inspection,
    ladders,
    moves,
    quality,
    requests,
    revisions,
    trends,
    usage,
)
from ladderlens.sources.archive import archived_snapshots
from ladderlens.sources.snapshots import read_documents
from tests.helpers import (
    assert_rows,
    fact,
    make_facts,
    make_df,
    make_links,
    make_snapshot_json,
)


def make_usage_fact(entity, period, pct, ladder="main", **columns):
    """Build a fact row for an entity used by `pct` percent of teams."""
    ratio = None if pct is None else pct / 50
    return fact(
        entity,
        period,
        usage_ratio=ratio,
        source_file=f"{period}_{ladder}.json",
        **columns,
    )


def make_revision(revision_id, day, counts, battles=10):
    return {
        "revision_id": revision_id,
        "source_file": "2024-01_main.json",
        "fetched_at": datetime(2024, 2, day),
        "info": {"battles": battles},
        "data": {entity: {"raw_count": count} for entity, count in counts.items()},
    }


def make_snapshot_files(spark, *files):
    rows = [
        {"path": p, "modified_at": datetime(2024, 3, day), "content": c}
        for p, day, c in files
    ]
    return archived_snapshots(make_df(spark, "snapshot_files", rows))


def test_usage_tiers(spark):
    facts = make_facts(
        spark,
        *[make_usage_fact("A", "2024-01", 40)] * 2,
        make_usage_fact("B", "2024-02", 10),
        make_usage_fact("C", "2024-02", None),
        make_usage_fact("A", "2024-04", 1),
        make_usage_fact("B", "2024-07", 0.5),
        make_usage_fact("A", "final", 90),
    )
    assert_rows(
        ladders.usage_tiers(facts),
        [
            ("main", "2024-Q1", "A", 20.0, "staple", None),
            ("main", "2024-Q1", "B", 5.0, "common", None),
            ("main", "2024-Q2", "A", 1.0, "niche", "staple"),
            ("main", "2024-Q3", "B", 0.5, "rare", None),
        ],
    )


def test_usage_by_rating(spark):
    facts = make_facts(
        spark,
        make_usage_fact("A", "2024-01", 10, "open-0"),
        make_usage_fact("A", "2024-01", 99, "open-900"),
        make_usage_fact("A", "2024-01", 30, "open-1700"),
        make_usage_fact("A", "2024-02", 20, "open-0"),
        make_usage_fact("B", "2024-02", 8, "open-1700"),
        make_usage_fact("C", "2024-02", None, "open-1700"),
        make_usage_fact("A", "2024-03", 50, "open-0"),
    )
    expected = [("A", 2, 15.0, 15.0, 0.0), ("B", 1, 0.0, 8.0, 8.0)]
    assert_rows(ladders.usage_by_rating(facts), expected)


def test_ladder_activity(spark):
    facts = make_facts(
        spark,
        make_usage_fact("A", "2023-01", 50, "x", raw_count=10),
        make_usage_fact("B", "2023-01", 25, "x", raw_count=5),
        make_usage_fact("A", "2024-01", 50, "x", raw_count=7),
        make_usage_fact("A", "2024-01", None, "y", raw_count=3),
        make_usage_fact("A", "final", 50, "y", raw_count=3),
    )
    by_ladder_and_year = [
        ("x", 2023, 1, 1, 10),
        ("x", 2024, 1, 1, 7),
        ("y", 2024, 1, 0, None),
    ]
    by_ladder = [("x", None, 2, 2, 17), ("y", None, 1, 0, None)]
    by_year = [(None, 2023, 1, 1, 10), (None, 2024, 2, 1, 7), (None, None, 3, 2, 17)]
    assert_rows(
        ladders.ladder_activity(facts), by_ladder_and_year + by_ladder + by_year
    )


def test_ladder_leaderboard(spark):
    tied = [make_usage_fact(entity, "2024-01", 10, "x") for entity in "CBA"]
    facts = make_facts(
        spark,
        *tied,
        make_usage_fact("A", "2024-01", 30, "y"),
        make_usage_fact("D", "2024-01", None, "y"),
    )
    assert_rows(
        ladders.ladder_leaderboard(facts, n=2),
        [
            ("x", 1, "A", 10.0, 20.0),
            ("x", 2, "B", 10.0, 10.0),
            ("y", 1, "A", 30.0, 20.0),
        ],
    )


def test_signature_moves(spark):
    facts = make_facts(
        spark,
        fact("A", moves={"all": 2, "y": 1, "x": 1, "": 9, "unknown": None}),
        fact("B", moves={"all": 2, "z": 2, "x": -5}),
        fact("C"),
    )
    assert_rows(
        moves.signature_moves(facts),
        [("A", 1, "x", 0.25, 2.0), ("A", 2, "y", 0.25, 2.0), ("B", 1, "z", 0.5, 2.0)],
    )


def test_moveset_drift(spark):
    facts = make_facts(
        spark,
        fact("A", "2020-05", moves={"old": 4}),
        fact("A", "2021-01", moves={"old": 2, "y": 1, "x": 1}),
        fact("A", "2022-12", moves={"old": 4, "y": 2, "x": 2, "z": None}),
        fact("A", "2024-01", moves={"new": 1}),
    )
    assert_rows(
        moves.moveset_drift(facts),
        [("A", 2021, 3, 0.5, "x"), ("A", 2022, 3, 0.0, None)],
    )


def test_reported_usage_gaps(spark):
    facts = make_facts(
        spark,
        make_usage_fact("B", "2024-01", 10, usage_reported=0.14),
        make_usage_fact("A", "2024-01", 20, usage_reported=0.16),
        make_usage_fact("C", "2024-01", 30, usage_reported=0.33),
        make_usage_fact("D", "2024-01", 40),
        make_usage_fact("A", "2024-02", None, usage_reported=0.5),
    )
    assert_rows(
        consistency.reported_usage_gaps(facts),
        [("2024-01_main.json", 3, 1.0, 4.0, "A")],
    )


def test_nature_map_gaps(spark):
    facts = make_facts(
        spark,
        fact(
            "A",
            natures={"Keen": 3, "Calm": 1},
            spreads={"Keen:1": 2, "Keen:2": 2, "Bold:1": 4},
        ),
        fact("A", spreads={"Bold:1": 100}),
        fact("B", natures={"Keen": 1}, spreads={"Keen:1": 5, "Calm:1": None}),
        fact("C", natures={"Keen": None}, spreads={"Keen:1": 1}),
    )
    assert_rows(
        consistency.nature_map_gaps(facts), [("A", 4.0, 8.0, 0.5), ("B", 1.0, 5.0, 0.0)]
    )


def test_stray_keys_reports_unnormalized_keys(spark):
    valid_rows = [fact("A", moves={"lowkick": 1}, teammates={"Some One": 1})] * 3
    facts = make_facts(
        spark, *valid_rows, fact("B", moves={"Low-Kick": 2}, items={"low kick": None})
    )
    assert_rows(
        consistency.stray_keys(facts),
        [
            ("moves", "Low-Kick", "lowkick", 1, 2.0, 0.25),
            ("items", "low kick", "lowkick", 1, None, 1.0),
        ],
    )


def test_revision_impact(spark):
    facts = make_facts(
        spark,
        make_usage_fact("A", "2024-01", 10, raw_count=2),
        make_usage_fact("A", "2024-02", 30, raw_count=6),
        make_usage_fact("Gone", "2024-01", 5, raw_count=1),
        make_usage_fact("Untouched", "2024-02", 5, raw_count=1),
    )
    revision_rows = [
        make_revision(1, 5, {"A": 99}),
        make_revision(2, 5, {"A": 10, "New": None}),
    ]
    assert_rows(
        revisions.revision_impact(
            make_df(spark, "snapshot_revisions", revision_rows), facts
        ),
        [
            ("A", 2, 8, 20.0, 2, 16, 40.0),
            ("Gone", 1, 1, 5.0, 0, None, None),
            ("New", 0, None, None, 1, None, None),
        ],
    )


def test_revision_changes(spark):
    revision_rows = [
        make_revision(9, 1, {"A": 1, "B": None, "C": 3}),
        make_revision(8, 2, {"Unplayed": 1}, battles=0),
        *[make_revision(2, 3, {"A": 1, "B": 2, "D": None})] * 2,
        make_revision(3, 3, {"A": 1, "B": 2}),
    ]
    assert_rows(
        revisions.revision_changes(
            make_df(spark, "snapshot_revisions", revision_rows)
        ).drop("source_file"),
        [
            (2, 9, "B", "recounted", None, 2),
            (2, 9, "C", "removed", 3, None),
            (2, 9, "D", "added", None, None),
            (3, 2, "D", "removed", None, None),
        ],
    )


def test_monthly_leaderboard(spark):
    january = [make_usage_fact(entity, "2024-01", 10) for entity in "ABC"]
    february = [
        make_usage_fact("C", "2024-02", 30),
        make_usage_fact("D", "2024-02", 20),
        make_usage_fact("A", "2024-02", None),
    ]
    facts = make_facts(spark, *january, *february, make_usage_fact("C", "2024-04", 5))
    assert_rows(
        trends.monthly_leaderboard(facts, n=2),
        [
            ("2024-01", 1, "A", 10.0, None),
            ("2024-01", 2, "B", 10.0, None),
            ("2024-02", 1, "C", 30.0, 3),
            ("2024-02", 2, "D", 20.0, None),
            ("2024-04", 1, "C", 5.0, None),
        ],
    )


def test_usage_movers(spark):
    before = [make_usage_fact(entity, "2023-12", 10) for entity in "ABCDE"]
    after = [
        make_usage_fact(e, "2024-01", pct)
        for e, pct in zip("BACDEF", (15, 15, 10, 4, None, 90))
    ]
    facts = make_facts(spark, *before, *after, make_usage_fact("A", "2024-03", 80))
    assert_rows(
        trends.usage_movers(facts, n=1),
        [("2024-01", "up", 1, "A", 15.0, 5.0), ("2024-01", "down", 1, "D", 4.0, -6.0)],
    )


def test_entity_lifespans(spark):
    usage_by_period = {
        "2023-11": 10,
        "2023-12": None,
        "2024-01": 30,
        "2024-03": 30,
        "final": 99,
    }
    rows = [
        make_usage_fact("A", period, pct) for period, pct in usage_by_period.items()
    ]
    assert_rows(
        trends.entity_lifespans(
            make_facts(spark, *rows, make_usage_fact("B", "2024-01", None))
        ),
        [
            ("A", "2023-11", "2024-03", 4, 3, "2024-01", 30.0),
            ("B", "2024-01", "2024-01", 1, 1, None, None),
        ],
    )


def test_diversity_and_shift(spark):
    counts = {"2024-01": (5, 5, None), "2024-02": (1, 0, 3), "2024-04": (2,)}
    rows = [
        fact(e, month, raw_count=n)
        for month in counts
        for e, n in zip("ABC", counts[month])
    ]
    assert_rows(
        trends.diversity_and_shift(make_facts(spark, *rows), n=1),
        [
            ("2024-01", 2, 0.5, 2.0, None),
            ("2024-02", 2, 0.75, 1.6, 0.75),
            ("2024-04", 1, 1.0, 1.0, None),
        ],
    )


def test_audit(spark):
    facts = make_facts(
        spark,
        *[
            make_usage_fact(
                "A", "2024-01", 100, raw_count=1, teammates={"B": 1, "X": 1, "Y": -1}
            )
        ]
        * 2,
        make_usage_fact("B", "2024-01", 0, raw_count=0, teammates={"A": 1}, moves={}),
        make_usage_fact("", "2024-13", None, teammates={"A": 1}, items={"": None}),
        make_usage_fact("C", "2024-02", 101, raw_count=1),
    )
    single_failure_checks = (
        "bad_period",
        "empty_entity",
        "null_count",
        "empty_key",
        "null_weight",
    )
    in_one_file = [("repeated_key", 2, 1), ("negative_weight", 2, 1)]
    in_two_files = [("bad_ratio", 2, 2), ("unlisted_teammate", 3, 2)]
    assert_rows(
        quality.audit(facts),
        [(name, 1, 1) for name in single_failure_checks] + in_one_file + in_two_files,
    )


def test_ladder_month_gaps(spark):
    rows = [
        fact("A", period)
        for period in ("2023-10", "2024-02", "2024-03", "2024-4", "2024-05")
    ]
    assert_rows(
        quality.ladder_month_gaps(
            make_facts(spark, *rows, make_usage_fact("A", "2023-12", 1, "other"))
        ),
        [("main", "2023-11", "2024-01", 3), ("main", "2024-04", "2024-04", 1)],
    )


def test_mean_usage_with_absences(spark):
    facts = make_facts(
        spark,
        make_usage_fact("A", "2024-01", 10),
        make_usage_fact("A", "2024-01", 30),
        make_usage_fact("B", "2024-02", 50),
        make_usage_fact("A", "2024-04", 40),
        make_usage_fact("B", "2024-05", None),
    )
    assert_rows(
        usage.mean_usage_with_absences(facts),
        [("A", "2024-01", 2, 3, 0.6, 0.4), ("B", "2024-02", 1, 2, 1.0, 0.5)],
    )


def test_battle_weighted_usage(spark):
    files = make_snapshot_files(
        spark,
        ("2024-01_a.json", 1, make_snapshot_json(10, A=20, B=10)),
        ("2024-01_b.json", 1, make_snapshot_json(90, A=30, C=None)),
        ("2024-01_c.json", 1, make_snapshot_json(None, A=99)),
    )
    assert_rows(
        usage.battle_weighted_usage(read_documents(files)),
        [("2024-01", "A", 50, 100, 25.0), ("2024-01", "B", 10, 100, 5.0)],
    )


def test_reconcile(spark):
    files = make_snapshot_files(
        spark, ("a.json", 2, "{}"), ("c.json", 1, "{}"), ("b.json", 1, "{}")
    )
    loaded_rows = [
        fact("A", source_file=name) for name in ("a.json", "a.json", "z.json")
    ]
    assert_rows(
        inspection.reconcile(files, make_facts(spark, *loaded_rows)),
        [
            ("a.json", "loaded", 2, "b.json"),
            ("b.json", "pending", 0, None),
            ("c.json", "pending", 0, "b.json"),
            ("z.json", "table_only", 1, None),
        ],
    )


def test_field_drift(spark):
    old_json = json.dumps(
        {"data": {"A": {"usage": 1, "Peaks": []}, "B": {"usage": None}, "C": None}}
    )
    new_json = json.dumps({"data": {"A": {"usage": 1}}})
    files = make_snapshot_files(
        spark, ("2020-01_a.json", 1, old_json), ("2024-01_a.json", 1, new_json)
    )
    assert_rows(
        inspection.field_drift(files),
        [
            ("usage", "Usage", 3, 2, "2020-01", "2024-01"),
            ("Peaks", None, 1, 1, "2020-01", "2020-01"),
        ],
    )


def test_standard_builds(spark):
    facts = make_facts(
        spark,
        fact(
            "A",
            abilities={"y": 1, "x": 1},
            items={"": 9, "orb": 0},
            moves={"a": 1, "b": 2},
        ),
        fact("A", spreads={"Keen:1": 1}, moves={"a": 2, "c": None}),
        fact("B"),
    )
    assert_rows(
        attributes.standard_builds(facts),
        [
            ("A", "2024-01", "x", None, "Keen:1", "a", "b", None, None),
            ("B", "2024-01", *[None] * 7),
        ],
    )


def test_attribute_histories(spark):
    facts = make_facts(
        spark,
        *[fact("A", moves={"jab": 1, "kick": -1})] * 2,
        fact("B", moves={"jab": 1, "kick": 1}, items={"orb": None}),
        fact("B", "2024-03", spreads={"Keen:1": 2, "Keen:2": 3}),
    )
    assert_rows(
        attributes.attribute_histories(facts),
        [
            ("moves", "jab", "2024-01", 3.0, 0.75, 2),
            ("moves", "kick", "2024-01", 1.0, 0.25, 1),
            ("natures", "Keen", "2024-03", 5.0, 1.0, 1),
        ],
    )


def test_spread_point_profile(spark):
    spreads = {
        "Keen:4/0/0/0/0/8": 3,
        "Keen:0/4/0/0/0/8": 1,
        "Keen:1": 9,
        "Calm:1/1/1/1/1/1": None,
    }
    profile = attributes.spread_point_profile(
        make_facts(spark, fact("A", spreads=spreads))
    )
    assert_rows(profile, [("A", "Keen", 4.0, 2, 3.0, 1.0, 0.0, 0.0, 0.0, 8.0)])


def test_synergy(spark):
    graph = Graph(make_links(spark, {("A", "B"): 3, ("A", "C"): 1, ("B", "C"): 4}))
    expected = [
        ("A", "B", 3.0, 0.75, 2.0),
        ("A", "C", 1.0, 0.25, 0.4),
        ("B", "C", 4.0, 1.0, 1.6),
    ]
    assert_rows(synergy(graph), expected)


def test_build_teams(spark):
    # D has the second-highest weight for both A and B, giving it the best combined fit score.
    weights = {"AB": 4, "AC": 4, "AD": 2, "BE": 5, "BD": 4, "BA": 1, "XY": 1}
    graph = Graph(
        make_links(spark, {tuple(edge): weight for edge, weight in weights.items()})
    )
    assert_rows(
        build_teams(graph, size=3),
        [
            *[("A", 1, "A", None), ("A", 2, "B", 0.4), ("A", 3, "D", 0.3)],
            *[("B", 1, "B", None), ("B", 2, "E", 0.5), ("B", 3, "D", 0.2)],
            *[("X", 1, "X", None), ("X", 2, "Y", 1.0)],
        ],
    )


def test_requested_attribute_rankings(spark):
    facts = make_facts(
        spark, fact("A", items={"y": 1, "x": 1, "lost": None, "bad": -1})
    )
    request_params = [
        ("items", "A", 1),
        ("items", "A", None),
        ("items", "A", 0),
        ("moves", "A", 5),
    ]
    columns = ("request_id", "kind", "subject", "top_n")
    request_rows = [
        dict(zip(columns, (request_id, *params)))
        for request_id, params in enumerate(request_params)
    ]
    full_ranking = [
        (1, 1, "x", 1.0),
        (1, 2, "y", 1.0),
        (1, 3, "bad", -1.0),
        (1, 4, "lost", None),
    ]
    rankings = requests.answer_attribute_rankings(
        make_df(spark, "report_requests", request_rows), facts
    )
    assert_rows(rankings, [(0, 1, "x", 1.0), *full_ranking])
