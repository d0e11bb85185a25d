import math

import numpy as np
import pyarrow as pa
import pytest

from ladderlens.llm import queries, substrings
from ladderlens.llm.substrings import remove_repeated_passages
from ladderlens.llm.words import Words
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    split_on_whitespace,
    windows,
)


def brute_force(rows, width):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in ranked_docs:
        for ngram in windows(words, width):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = [
            i
            for i, ngram in enumerate(windows(words, width))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, rows, width=13, **options):
    result = remove_repeated_passages(
        make_documents(spark, rows), width=width, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.kept_text))
        for r in result
    ]
    assert_rows(actual, list(brute_force(rows, width)))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(5, " x\ta b\nc  y\n\nz a b c"), (-2, "a b c a b c"), (7, "A b c")]
    result = remove_repeated_passages(make_documents(spark, rows), width=3).orderBy(
        "doc_id"
    )
    assert collect_rows(result, "kept_text", "removed_spans", "n_removed") == [
        ("a b c a b c", [], 0),
        (" x\ty\n\nz ", [(1, 4), (6, 9)], 6),
        ("A b c", [], 0),
    ]


@pytest.mark.parametrize("width, vocabulary", [(1, 3000), (4, 9), (13, 2)])
def test_random_repeats_match_brute_force(spark, width, vocabulary):
    rows = [
        (i * 37 % 101, " ".join(random_words(i, i, vocabulary))) for i in range(100)
    ]
    assert_equals_brute_force(spark, rows, width)


def test_deduplicates_frequent_passage_with_small_buckets_and_no_broadcast(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = random_words("shared", 60)
    rows = [
        (-i, " ".join(random_words(i, 9) + passage[i % 50 :] + random_words(-i, 20)))
        for i in range(150)
    ]
    assert_equals_brute_force(spark, rows, bucket_bytes=100)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    text_a = " ".join(random_words(1, 30))
    text_b = " ".join(random_words(2, 30))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
    ]
    assert_equals_brute_force(
        spark, [*rows, (None, text_b), (None, "a " * 20), (None, "a " * 20)]
    )


@pytest.mark.parametrize("doc_id, broadcast_threshold", [(7, "10MB"), (None, "-1")])
def test_texts_with_same_id_have_independent_spans(
    spark, configure, doc_id, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    # These two texts collide under Spark's 32-bit hash.
    duplicate_text = "w381327 tail"
    unique_text = "w037219 tail"
    assert_equals_brute_force(
        spark,
        [(1, duplicate_text), (doc_id, duplicate_text), (doc_id, unique_text)],
        width=2,
    )


def test_identical_rows_are_deduplicated_before_span_merge(spark, monkeypatch):
    merge_spans = substrings._merge_spans
    row_counts = []

    def count_and_merge(repeats_df):
        row_counts.append(repeats_df.count())
        return merge_spans(repeats_df)

    monkeypatch.setattr(substrings, "_merge_spans", count_and_merge)
    text = " ".join(random_words(1, 13))
    assert_equals_brute_force(spark, [(1, text), *[(2, text)] * 2000])
    assert row_counts == [1]


def test_common_phrase_does_not_cause_bucket_skew(spark):
    texts = [
        " ".join(f"in all texts {word}" for word in random_words(i, 50))
        for i in range(200)
    ]
    partitioner = substrings._plan_partitioning(
        make_documents(spark, enumerate(texts)), 13, 1, 1000
    )
    words = Words(pa.array(texts))
    bucket_sizes = np.bincount(
        partitioner.buckets(words.hashes(), words.windows(13)[0])
    )
    assert bucket_sizes.max() < 4 * bucket_sizes.mean()


def test_handles_extra_columns_and_empty_input(spark):
    docs = corpus.with_colliding_columns(
        make_documents(spark, [(1, "a b")]), "n_words", "removed_spans"
    )
    corpus.assert_colliding_columns_preserved(remove_repeated_passages(docs))
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_report_matches_sql(spark, medium_data):
    result = queries.repeated_passages(spark, medium_data)
    corpus.assert_agrees_with_sql(result, medium_data, queries.REPEATED_PASSAGES_SQL)
