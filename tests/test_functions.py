"""Tests for column expressions on edge-case inputs, with and without ANSI mode."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ladderlens.functions import names, periods, usage
from ladderlens.operators.overview import summarize_maps
from tests.helpers import fact, make_facts, collect_rows

INVALID_MONTHS = [
    "2022-7",
    "2022-13",
    "2022-00",
    "2022-07-15",
    "2022-07\n",
    " 2022-07",
    "",
    "٢٠٢٢-07",
]

CASES = {
    periods.period_from_filename: {
        "2024-01_a_b.json": "2024-01",
        "a.json": "a.json",
        "_a": "",
    },
    periods.is_month: {"2022-07": True, **dict.fromkeys(INVALID_MONTHS, False)},
    periods.period_to_month: {
        "2022-07": date(2022, 7, 1),
        **dict.fromkeys(INVALID_MONTHS),
    },
    periods.month_number: {
        "2021-12": 24263,
        "2022-01": 24264,
        **dict.fromkeys(INVALID_MONTHS),
    },
    names.normalize_name: {
        "Veil-Step Ward": "veilstepward",
        "King's\tGuard": "king's\tguard",
        "É\N{NO-BREAK SPACE}A\N{EN DASH}I": "é\N{NO-BREAK SPACE}a\N{EN DASH}i",
        "ΟΔΟΣ İ": "οδοςi\N{COMBINING DOT ABOVE}",
        " - ": "",
        None: None,
    },
    names.is_blank_name: {"": True, " -- ": True, "-a-": False, "\t": False},
    names.nature_of_spread: {
        "Keen:1/2": "Keen",
        "a:b:c": "a",
        " Plain": " Plain",
        ":1": "",
    },
    names.is_well_formed_spread: {
        "Keen:252/4/0/0/0/252": True,
        ":0/0/0/0/0/007": True,
        "Keen:0/0/0/0/0/0\n": False,
        "a:b:0/0/0/0/0/0": False,
        "Keen:0/0/0/0/0": False,
        "Keen:1000/0/0/0/0/0": False,
    },
    names.points_of_spread: {"a/b:1/2/3/4/5/006": [1, 2, 3, 4, 5, 6]},
    names.ladder_from_filename: {
        "2024_a_b-0.json.json": "a_b-0.json",
        "a.json": "a",
        "1_a": "a",
    },
}


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.parametrize("function", CASES)
def test_string_function(spark, function):
    facts = make_facts(spark, *(fact(text) for text in CASES[function]))
    assert (
        dict(collect_rows(facts.select("entity", function("entity"))))
        == CASES[function]
    )


def test_normalize_move_name_matches_column_expression():
    for raw_name, expected in CASES[names.normalize_name].items():
        assert raw_name is None or names.normalize_move_name(raw_name) == expected


def test_month_label_is_inverse_of_month_number(spark):
    months = ["0999-01", "2021-12", "2022-01"]
    facts = make_facts(spark, *(fact("A", month) for month in months))
    labels = facts.select(periods.month_label(periods.month_number("period")))
    assert collect_rows(labels) == [(month,) for month in months]


def test_usage_ratio_is_null_for_zero_or_null_battles(spark):
    ratios = [
        usage.usage_ratio(F.lit(3), F.lit(n).cast("bigint")) for n in (2, 0, None)
    ]
    assert collect_rows(spark.range(1).select(*ratios)) == [(1.5, None, None)]


def test_summarize_maps_distinguishes_null_and_empty_maps(spark):
    facts = make_facts(
        spark,
        fact("A"),
        fact("B", items={}, moves={"jab": None}),
        fact("C", items={"orb": -1.0, "hat": None}, spreads={"": 3.0}),
    )
    summaries = summarize_maps(facts).select("n_items", "n_entries", "total_weight")
    assert collect_rows(summaries) == [(None, 0, None), (0, 1, None), (2, 3, 2.0)]
