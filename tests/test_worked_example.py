"""End-to-end tests on three small snapshot files with hand-calculated expected results."""

import json
from datetime import date

import pytest

from ladderlens.jobs.load import load_folder
from ladderlens.operators import attributes, overview, usage
from ladderlens.sources.table import read_facts
from tests.helpers import assert_rows, collect_rows, write_files

SNAPSHOTS = {
    "2024-01_main.json": {
        "info": {"number of battles": 10},
        "data": {
            "Alpha": {
                "Raw count": 12,
                "Usage": 0.5,
                "Abilities": {"guard": 12},
                "Items": {"berry": 8, "orb": 4},
                "Moves": {"quickjab": 10, "uturn": 6, "": 2},
                "Teammates": {"Beta": 6, "Gamma-X": 2.5},
                "Nature": {"Hasty": 99},
                "Spreads": {"Bold:252/0/252": 7, "Bold:4/0/252": 2, "Calm:252/0/4": 3},
            },
            "Beta": {
                "Raw count": 6,
                "usage": 0.25,
                "Extra": [1],
                "Items": {},
                "Moves": {"uturn": 1.5},
                "Teammates": {"Alpha": 6},
            },
            "Gamma-X": {"Raw count": 18},
        },
    },
    "2024-02_main.json": {
        "info": {"number of battles": 20},
        "data": {
            "Alpha": {
                "Raw count": 8,
                "Items": {"orb": 4, "scarf": 4},
                "Moves": {"quickjab": 8},
                "Teammates": {"Beta": -1},
                "Spreads": {"Calm:252/0/4": 7, "Plain": 1},
            },
            "Beta": {"Raw count": 12, "Moves": {"uturn": 4, "kingsguard": 3}},
        },
    },
    "2024-03_main.json": {
        "data": {
            "Alpha": {"Raw count": 5, "Items": {"berry": None}},
            "Delta": {"Raw count": 1},
        }
    },
}

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

EXPECTED_RESULTS = [
    (overview.rows_per_period, [], [("2024-01", 3), ("2024-02", 2), ("2024-03", 2)]),
    (overview.first_periods, [2], [("2024-01", 3), ("2024-02", 2)]),
    (overview.distinct_entities, [], [(4,)]),
    (
        usage.mean_usage,
        [],
        [("Gamma-X", 1.8), ("Alpha", 0.8), ("Beta", 0.6), ("Delta", None)],
    ),
    (
        usage.mean_usage,
        ["2024-02", "2024-03"],
        [("Beta", 0.6), ("Alpha", 0.4), ("Delta", None)],
    ),
    (usage.mean_usage, ["2024-03", "2024-02"], []),
    (
        usage.total_usage,
        [],
        [("Alpha", 25), ("Beta", 18), ("Gamma-X", 18), ("Delta", 1)],
    ),
    (
        usage.total_usage,
        ["2024-02", "2024-03"],
        [("Alpha", 13), ("Beta", 12), ("Delta", 1)],
    ),
    (usage.total_usage, ["2024-02-01"], [("Alpha", 5), ("Delta", 1)]),
    (usage.top_usage_pct, [2], [(1, "Gamma-X", 90.0), (2, "Alpha", 40.0)]),
    (usage.top_usage_pct, [0], []),
    (
        usage.usage_trend,
        [["Alpha", "Nobody", "Alpha"]],
        [
            ("Alpha", "2024-01", JANUARY, 60.0),
            ("Alpha", "2024-02", FEBRUARY, 20.0),
            ("Alpha", "2024-03", MARCH, None),
        ],
    ),
    (usage.usage_trend, [[]], []),
    (
        attributes.attribute_totals,
        ["Alpha", "teammates"],
        [("Beta", 5.0), ("Gamma-X", 2.5)],
    ),
    (
        attributes.attribute_totals,
        ["Alpha", "items"],
        [("berry", 8), ("orb", 8), ("scarf", 4)],
    ),
    (attributes.attribute_totals, ["alpha", "items"], []),
    (
        attributes.attribute_totals,
        ["Alpha", "moves"],
        [("quickjab", 18), ("uturn", 6), ("", 2)],
    ),
    (
        attributes.attribute_totals,
        ["Alpha", "natures"],
        [("Calm", 10), ("Bold", 9), ("Plain", 1)],
    ),
    (
        attributes.attribute_totals,
        ["Alpha", "spreads"],
        [
            ("Calm:252/0/4", 10),
            ("Bold:252/0/252", 7),
            ("Bold:4/0/252", 2),
            ("Plain", 1),
        ],
    ),
    (attributes.top_attribute, ["Alpha", "items", 1], [(1, "berry", 8)]),
    (attributes.move_history, ["U-turn"], [("2024-01", 7.5), ("2024-02", 4.0)]),
    (attributes.move_history, ["King's Guard"], []),
    (
        attributes.move_history_series,
        ["Quick Jab"],
        [("2024-01", JANUARY, 10.0), ("2024-02", FEBRUARY, 8.0)],
    ),
]


@pytest.fixture(scope="module")
def facts(spark, tmp_path_factory):
    contents = {
        name: json.dumps(snapshot, indent=2) for name, snapshot in SNAPSHOTS.items()
    }
    table = str(tmp_path_factory.mktemp("table"))
    assert (
        load_folder(
            spark, write_files(tmp_path_factory.mktemp("folder"), contents), table
        )
        == 7
    )
    return read_facts(spark, table)


@pytest.mark.parametrize(("analysis", "arguments", "expected"), EXPECTED_RESULTS)
def test_analysis_returns_expected_rows_in_order(facts, analysis, arguments, expected):
    assert_rows(facts.transform(analysis, *arguments), expected, ordered=True)


def test_profile_counts_reflect_field_case_mismatch_and_missing_header(facts):
    non_null = dict(
        collect_rows(overview.table_profile(facts), "column_name", "non_null_rows")
    )
    assert (
        non_null["entity"],
        non_null["usage_reported"],
        non_null["usage_ratio"],
    ) == (7, 1, 5)


def test_unknown_attribute_raises_value_error(facts):
    with pytest.raises(ValueError, match="unknown attribute"):
        attributes.attribute_totals(facts, "Alpha", "hats")
