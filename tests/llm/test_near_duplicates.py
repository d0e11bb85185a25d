import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ladderlens.llm import queries, set_links
from ladderlens.llm.minmax_hash import MinMaxHasher
from ladderlens.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_words


def brute_force(rows, width):
    tokenized = [
        corpus.split_on_whitespace(corpus.lowercase_ascii(text)) for _, text in rows
    ]
    shingle_sets = [
        set(corpus.windows(words, min(width, len(words)) or 1)) for words in tokenized
    ]
    labels = [doc_id for doc_id, _ in rows]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= 80 * (
            len(left) + len(right) - overlap
        ):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (i, len(shingles), label, i == label)
        for (i, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(words, seed, n_edits):
    words = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_minmax_hash_estimates_jaccard_similarity_without_bias():
    hasher = MinMaxHasher(0.8, 1e-6)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (2000, 50)).astype(np.uint64)
    offsets = np.arange(2001) * 45
    left, right = (
        hasher.signatures(s.ravel(), offsets) for s in (unions[:, :45], unions[:, 5:])
    )
    assert left.shape[1] == 2 * hasher.n_permutations
    for half in np.hsplit(left == right, 2):
        assert half.mean() == pytest.approx(0.8, abs=0.005)
    assert (left == right).mean(axis=1).var() < 1.1 * 0.8 * 0.2 / left.shape[1]
    assert (hasher.buckets(left) == hasher.buckets(right)).any(axis=1).all()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [(100 - step, " ".join(words[step : step + 12])) for step in range(40)]
    rows = [*chain, (1, " ".join(words[100:111])), (2, " ".join(words[101:112]))]
    result = find_near_duplicates(make_documents(spark, rows), shingle_words=4)
    expected = [(doc_id, 9, 61, doc_id == 61) for doc_id, _ in chain]
    assert_rows(result, [*expected, (1, 8, 1, True), (2, 8, 2, True)])


def test_many_near_threshold_documents_match_brute_force_with_small_tiles(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(set_links, "TILE_SHINGLES", 8000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = random_words("base", 100)
    texts = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(200)] + [
        apply_random_edits(base, 7, 4)
    ] * 100
    rows = [(i * 7 % 307, text) for i, text in enumerate(texts)]
    expected = brute_force(rows, 4)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 150
    assert_rows(
        find_near_duplicates(make_documents(spark, rows), shingle_words=4), expected
    )


def test_prunes_candidates_that_only_share_a_common_passage(spark):
    shared_shingles = list(range(7))
    shingles_by_node = {
        node: shared_shingles + [100 * node, 100 * node + 1, 100 * node + 2]
        for node in range(1, 30)
    }
    shingles_by_node[30] = shingles_by_node[29][:8] + [-1, -2]
    shingle_sets = [
        (node, np.array(shingles, np.int64).tobytes())
        for node, shingles in shingles_by_node.items()
    ]
    shingle_sets = corpus.make_typed_df(
        spark, shingle_sets, node=pa.int64(), shingles=pa.binary()
    )
    members = shingle_sets.selectExpr(
        "0L AS bucket", "node", "10L AS size", "node AS component"
    )
    candidates = set_links.filter_cross_component_candidates(
        members, shingle_sets, Fraction(4, 5)
    )
    assert sorted(collect_rows(candidates, "node")) == [(29,), (30,)]


def test_compares_all_nodes_despite_bit_collisions_within_tile(spark, monkeypatch):
    monkeypatch.setattr(set_links, "TILE_SHINGLES", 1 << 18)
    duplicate_sets = [
        (node, np.array([node // 2], np.int64).tobytes()) for node in range(600)
    ]
    shingle_sets = corpus.make_typed_df(
        spark, duplicate_sets, node=pa.int64(), shingles=pa.binary()
    )
    member_exprs = [
        "1L AS size",
        "0L AS anchor",
        "node AS component",
        "node % 2 = 0 AS probes",
    ]
    members = shingle_sets.selectExpr("node DIV 2 AS bucket", "node", *member_exprs)
    links = set_links.verify_candidate_links(
        members, shingle_sets, Fraction(4, 5)
    ).distinct()
    assert_rows(links, [(node, node + 1) for node in range(0, 600, 2)])


def test_handles_edge_case_texts(spark):
    rows = list(
        enumerate(
            [*corpus.EDGE_CASE_TEXTS * 2, "WORD", "a b", "A\n b", "a b c", "É", "é"]
        )
    )
    assert_rows(find_near_duplicates(make_documents(spark, rows)), brute_force(rows, 5))


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
    ]
    docs = corpus.with_colliding_columns(
        make_documents(spark, rows), "kept", "component"
    )
    result = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    expected = [
        (None, None),
        (None, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert_rows(
        result,
        [
            (doc_id, component_id, doc_id == component_id)
            for doc_id, component_id in expected
        ],
    )
    corpus.assert_colliding_columns_preserved(
        deduplicated_df := remove_near_duplicates(docs)
    )
    expected_deduplicated = [(None, "a"), (None, "a"), (1, "a"), (2, "b"), (4, None)]
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_deduplicated)


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_handles_input_without_duplicates(spark, rows):
    assert_rows(find_near_duplicates(make_documents(spark, rows)), brute_force(rows, 5))


def test_report_matches_brute_force(spark, medium_data):
    rows = corpus.read_rows(medium_data, "documents", "doc_id", "text")
    assert_rows(queries.near_duplicate_groups(spark, medium_data), brute_force(rows, 4))
