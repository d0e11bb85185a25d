import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladderlens.llm import queries
from ladderlens.llm.decontamination import find_contamination, remove_contaminated
from ladderlens.llm.suffix_array import SuffixArray
from tests.helpers import assert_rows, executed_plan, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    normalized_words,
    random_words,
    windows,
)

CODES = st.lists(st.integers(0, 3)).map(lambda codes: [*codes, 0])


def make_items(spark, rows):
    return corpus.make_typed_df(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force(rows, items, width):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := normalized_words(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def assert_equals_brute_force(spark, rows, items, window, **options):
    docs = make_documents(spark, rows)
    benchmark = make_items(spark, items)
    result = find_contamination(docs, benchmark, window=window, **options)
    result = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_rows(result, list(brute_force(rows, items, window)))


@given(CODES, CODES)
def test_suffix_array_finds_all_matches_of_every_length(codes, patterns):
    suffix_array = SuffixArray(np.array(codes))
    actual = {
        (length, start, position)
        for length, ranges in enumerate(suffix_array.search(np.array(patterns)), 1)
        for start, low, high in zip(*ranges)
        for position in suffix_array.places[low:high]
    }
    assert actual == {
        (length, start, position)
        for start in range(len(patterns))
        for length in range(1, patterns.index(0, start) - start + 1)
        for position in range(len(codes))
        if codes[position : position + length] == patterns[start : start + length]
    }


def test_locates_longest_matches(spark):
    items = make_items(spark, [(9, "a b c d e f"), (10, "x b c d"), (3, "Short one")])
    docs = make_documents(
        spark, [(1, "z B, c-d e z z b c d; short ONE"), (2, "a b"), (3, "c d")]
    )
    result = find_contamination(docs.coalesce(1), items, window=3).orderBy("doc_id")
    assert collect_rows(result, "matches", "item_ids", "n_hit") == [
        ([(1, 4, "9", 1), (7, 3, "10", 1), (10, 2, "3", 0)], ["10", "3", "9"], 9),
        ([], [], 0),
        ([], [], 0),
    ]


def test_handles_very_long_benchmark_items(spark):
    book_words = random_words("book", 100_000)
    items = make_items(spark, [(1, " ".join(book_words)), (2, "again " * 30_000)])
    docs = make_documents(
        spark,
        [(1, " ".join(["new", *book_words[7:-3], "new"])), (2, "again " * 40_000)],
    )
    excerpt_row, repetitive_row = (
        find_contamination(docs, items).orderBy("doc_id").collect()
    )
    assert excerpt_row.matches == [(1, 99_990, "1", 7)]
    assert (repetitive_row.n_hit, repetitive_row.item_ids) == (40_000, ["2"])


@pytest.mark.parametrize("options", [{}, {"block_bytes": 1000, "shard_bytes": 500}])
def test_random_overlaps_match_brute_force(spark, options):
    rows = [(i, " ".join(random_words(i, i, 4))) for i in range(80)]
    items = [(i % 20, " ".join(random_words(-i, 3 + i, 4))) for i in range(25)]
    assert_equals_brute_force(spark, rows + rows[-5:], items, 6, **options)


def test_handles_edge_case_texts_and_ids_in_both_tables(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one word"),
        (None, "one word"),
        (3, "élan ÉLAN"),
    ]
    items = [
        (1, None),
        (2, "..."),
        (None, "WORD"),
        (4, "again " * 40),
        (4, "again " * 40),
    ]
    assert_equals_brute_force(spark, rows, [*items, (5, "Élan Élan")], 10)


def test_handles_empty_tables(spark):
    assert_equals_brute_force(spark, [(1, "a b"), (2, None)], [], 10)
    assert_equals_brute_force(spark, [], [(1, "a")], 10)


def test_removal_preserves_clean_documents_and_extra_columns(spark):
    docs = corpus.with_colliding_columns(
        make_documents(spark, [(1, "a b"), (2, "b")]), "contaminated", "matches"
    )
    items = corpus.with_colliding_columns(make_items(spark, [(1, "a")]), "doc_id")
    corpus.assert_colliding_columns_preserved(find_contamination(docs, items))
    assert (
        remove_contaminated(docs, items).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_report_matches_brute_force_without_shuffle(spark, medium_data):
    rows = corpus.read_rows(medium_data, "documents", "doc_id", "text")
    items = corpus.read_rows(medium_data, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force(rows, items, 10)
    ]
    result = queries.benchmark_overlap(spark, medium_data)
    assert any(row[-1] for row in expected) and "Exchange" not in executed_plan(result)
    assert_rows(result.drop("longest_match"), expected)
