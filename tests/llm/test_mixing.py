import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderlens.llm import queries
from ladderlens.llm.mixing import explode_copies, mix_to_targets
from tests.helpers import assert_rows, executed_plan, collect_rows
from tests.llm import corpus


def make_sized_documents(spark, rows):
    """Create a documents DataFrame from (source, lang, n_tokens) tuples."""
    types = {"source": pa.string(), "lang": pa.string(), "n_tokens": pa.int64()}
    rows_with_ids = [(doc_id, "", *row) for doc_id, row in enumerate(rows)]
    return corpus.make_typed_df(
        spark, rows_with_ids, doc_id=pa.int64(), text=pa.string(), **types
    )


def shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * weight_fn(row)
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_correlated_marginals_converge_to_targets(spark):
    rng = random.Random(0)
    cells = {
        ("web", "en"): 9000,
        ("web", "de"): 1000,
        ("book", "en"): 2000,
        ("book", "de"): 4000,
    }
    rows = [
        (*cell, rng.randrange(50, 150)) for cell, n in cells.items() for _ in range(n)
    ]
    targets = {"source": {"web": 0.4, "book": 0.6}, "lang": {"en": 0.7, "de": 0.3}}
    mixed = mix_to_targets(
        make_sized_documents(spark, rows), targets, token_fraction=0.25
    ).collect()
    for column, target in targets.items():
        assert shares(mixed, column, lambda row: row.rate) == pytest.approx(
            target, abs=1e-3
        )
        assert shares(mixed, column, lambda row: row.n_copies) == pytest.approx(
            target, abs=0.03
        )
    sampled_tokens = sum(row.n_tokens * row.n_copies for row in mixed)
    assert sampled_tokens == pytest.approx(0.25 * sum(row[2] for row in rows), rel=0.05)
    # Raking only scales rows and columns, so it preserves the cells' odds ratio.
    rates = {(row.source, row.lang): row.rate for row in mixed}
    off_diagonal_product = rates["web", "de"] * rates["book", "en"]
    assert rates["web", "en"] * rates["book", "de"] == pytest.approx(
        off_diagonal_product
    )


def test_handles_nulls_values_without_targets_and_undersized_source(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        ("a", "en", 10),
        (None, "en", 100),
        ("c", "en", 90),
        ("a", "en", None),
        ("d", "en", -1),
    ]
    mixed = mix_to_targets(
        make_sized_documents(spark, rows),
        {"source": {"a": 1, None: 1, "d": 5, "absent": 9}},
    )
    assert_rows(
        mixed.select("doc_id", "rate"),
        [(0, 1.0), (1, 0.5), (2, 0.0), (3, 0.0), (4, 0.0)],
    )


def test_multiple_epochs_upsample_documents(spark):
    docs = make_sized_documents(spark, [("a", "en", 10), ("b", "en", 30)])
    mixed = mix_to_targets(docs, {"source": 0.0}, token_fraction=1.5, max_epochs=4)
    assert_rows(
        explode_copies(mixed).select("doc_id", "copy"), [(0, 1), (0, 2), (0, 3), (1, 1)]
    )


def test_sampling_is_consistent_across_partitioning_and_duplicate_rows(spark):
    docs = make_sized_documents(spark, [("a", "en", 5)] * 50)
    baseline = collect_rows(mix_to_targets(docs, {"source": 1.0}), "doc_id", "n_copies")
    result = mix_to_targets(docs.union(docs).repartition(7), {"source": 1.0})
    assert_rows(result.select("doc_id", "n_copies"), baseline * 2)


def test_warns_when_raking_does_not_converge(spark):
    docs = make_sized_documents(spark, [("a", "en", 1), ("b", "en", 9)])
    with pytest.warns(UserWarning, match="still moved"):
        mix_to_targets(docs, {"source": 0.0}, max_sweeps=1)


def test_handles_edge_case_texts_extra_columns_and_empty_input(spark):
    docs = corpus.make_documents(
        spark, [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "nameless")]
    )
    docs = docs.withColumns({"source": F.lit("a"), "lang": F.lit(None).cast("string")})
    mixed = queries.mix_documents(corpus.with_colliding_columns(docs, "rate", "topic"))
    corpus.assert_colliding_columns_preserved(mixed)
    has_positive_rate = [row.rate > 0 for row in mixed.orderBy("doc_id").collect()]
    assert has_positive_rate == [1, 0, 0, 0, 1, 1, 1, 1, 1]
    assert (
        mix_to_targets(make_sized_documents(spark, []), {"source": 0.5}).collect() == []
    )


def test_report_temperature_scales_all_marginals_without_python_udfs(
    spark, medium_data
):
    result = queries.mixture(spark, medium_data)
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = result.collect()
    assert len(rows) == len(corpus.read_rows(medium_data, "documents", "doc_id"))
    for column, exponent in queries.MIXING_TARGETS.items():
        weights = {
            k: share**exponent for k, share in shares(rows, column, lambda _: 1).items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert shares(rows, column, lambda row: row.probability) == pytest.approx(
            target, abs=1e-3
        )
