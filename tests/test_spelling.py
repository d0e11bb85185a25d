"""Test spelling suggestions against a brute-force comparison of every name and entity."""

from collections import Counter

import pytest

from ladderlens.operators.spelling import suggest_entity_names
from ladderlens.plans import requests as plans
from tests.helpers import (
    assert_rows,
    fact,
    make_facts,
    make_df,
    run_sql,
    arrow_to_tuples,
)

REQUESTED_NAMES = """
    SELECT subject FROM report_requests
    WHERE kind IN ('teammates', 'items', 'moves', 'natures', 'spreads') AND subject IS NOT NULL
    UNION ALL
    SELECT unnest(list_distinct(entities)) FROM report_requests WHERE kind = 'usage_trend'"""


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev[j] + 1, row[-1] + 1, prev[j - 1] + (source_char != target_char)
                )
            )
    return row[-1]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_suggestions_match_brute_force_search(spark, request, data):
    folder = request.getfixturevalue(data)

    def count_names(query):
        return Counter(name for (name,) in arrow_to_tuples(run_sql(folder, query)))

    def normalize(name):
        return name.lower().replace(" ", "").replace("-", "")

    known = count_names("SELECT entity FROM usage_facts")
    requested = count_names(REQUESTED_NAMES)
    expected = []
    for input_name in requested.keys() - known.keys():
        distance, _, entity = min(
            (edit_distance(normalize(input_name), normalize(entity)), -n_facts, entity)
            for entity, n_facts in known.items()
            if normalize(entity)
        )
        match = (
            (entity, distance)
            if normalize(input_name) and distance <= 1
            else (None, None)
        )
        expected.append((input_name, requested[input_name], *match))
    assert expected
    assert_rows(plans.suggest_entity_names(spark, folder), expected)


def test_suggestions_allow_one_edit_at_any_position(spark):
    known = ["Abc", "Abd", "Abd", "Öl-\U0001f600", "", "x"]
    expected = {
        " A-BC": ("Abc", 0),
        **dict.fromkeys(["bc", "ac", "zbc", "azc", "zabc", "abzc", "abcz"], ("Abc", 1)),
        **dict.fromkeys(["ab", "abz"], ("Abd", 1)),
        **dict.fromkeys(["ol\U0001f600", "öl"], ("Öl-\U0001f600", 1)),
        **dict.fromkeys(["bac", "abczz", " - "], (None, None)),
    }
    names = [*expected, *expected, "Abc", None]
    requests = [
        {"request_id": 1, "kind": "usage_trend", "entities": names},
        {"request_id": 2, "kind": "move_history", "subject": "abe"},
    ]
    suggestions = suggest_entity_names(
        make_df(spark, "report_requests", requests),
        make_facts(spark, *map(fact, known)),
    )
    assert_rows(
        suggestions, [(input_name, 1, *match) for input_name, match in expected.items()]
    )
