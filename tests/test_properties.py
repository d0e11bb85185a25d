"""Property-based tests for query invariants that hold for any fact table."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlens.operators import attributes, quality, usage
from tests.helpers import assert_rows, fact, make_facts, collect_rows

# Multiples of 0.25 sum exactly in floating point, regardless of order.
QUARTERS = st.none() | st.integers(-8, 40).map(lambda quarters: quarters / 4)
FACTS = st.lists(
    st.builds(
        fact,
        entity=st.sampled_from(["A", "a", "B", ""]),
        period=st.sampled_from(["2024-01", "2024-02", "2024-2", ""]),
        raw_count=st.none() | st.integers(0, 2**40),
        usage_ratio=QUARTERS,
        spreads=st.none()
        | st.dictionaries(st.text("ab:", max_size=3), QUARTERS, max_size=4),
    ),
    min_size=4,
    max_size=25,
)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(rows=FACTS)
def test_total_nature_weight_equals_total_spread_weight(spark, rows):
    def sum_weights(attribute):
        totals = attributes.attribute_totals(make_facts(spark, *rows), "A", attribute)
        return sum(weight or 0 for _, weight in collect_rows(totals))

    assert sum_weights("natures") == pytest.approx(sum_weights("spreads"))


@few_examples
@given(rows=FACTS)
def test_duplicating_rows_doubles_totals_and_preserves_means(spark, rows):
    facts = make_facts(spark, *rows)
    duplicated_facts = make_facts(spark, *rows, *rows)
    doubled_totals = [
        (entity, total and 2 * total)
        for entity, total in collect_rows(usage.total_usage(facts))
    ]
    assert_rows(usage.total_usage(duplicated_facts), doubled_totals, ordered=True)
    assert_rows(
        usage.mean_usage(duplicated_facts),
        collect_rows(usage.mean_usage(facts)),
        ordered=True,
    )


@few_examples
@given(rows=FACTS, n=st.integers(1, 3))
def test_top_n_is_prefix_of_longer_ranking_over_full_range(spark, rows, n):
    facts = make_facts(spark, *rows)
    longer_ranking = collect_rows(
        usage.top_usage_pct(facts, n + 1, start="", end="9999")
    )
    assert_rows(usage.top_usage_pct(facts, n), longer_ranking[:n], ordered=True)


@few_examples
@given(rows=FACTS)
def test_duplicate_counts_account_for_every_row(spark, rows):
    distinct_rows = [row for index, row in enumerate(rows) if row not in rows[:index]]
    duplicate_counts = collect_rows(
        quality.deduplicate_facts(make_facts(spark, *rows, *rows)), "n_copies"
    )
    assert_rows(duplicate_counts, [(2 * rows.count(row),) for row in distinct_rows])
