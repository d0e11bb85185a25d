"""Tests for the toxicity classifier, using nonsense words as synthetic toxic terms."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ladderlens.llm import queries
from ladderlens.llm.ftrl import Ftrl
from ladderlens.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_words


def make_labels(spark, rows):
    return corpus.make_typed_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_example(i):
    """Build a text with both marker words. Only toxic texts contain the skip-gram "zorp _ blick"."""
    first, second = ("zorp", "blick") if i % 4 == 0 else ("blick", "zorp")
    return " ".join(
        [*random_words(i, 9, 300), first, f"any{i}", second, *random_words(-i, 9, 300)]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(spark, [(i, make_example(i)) for i in range(1200)])
    labels = make_labels(spark, [(i, int(i % 4 == 0)) for i in range(1200)])
    return train_toxicity(docs, labels, shard_examples=400)


def test_single_ftrl_update_matches_hand_computed_values():
    ftrl, (z, n) = Ftrl(alpha=2, beta=1, l1=0.2, positive_weight=1), np.zeros((2, 3))
    ftrl.learn(z, n, np.array([1, 0.25, 1]), [(np.array([0, 1]), True)], 1)
    assert (z.tolist(), n.tolist()) == ([-0.5, -0.125, 0], [0.25, 0.125**2, 0])
    assert ftrl.weights(z, n, 1).tolist() == pytest.approx([0.3 * 2 / 1.5, 0, 0])


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark, model):
    held_out_docs = make_documents(
        spark, [(i, make_example(i)) for i in range(5000, 5200)]
    )
    scored = score_toxicity(held_out_docs, model).select("doc_id", "predicted")
    assert_rows(scored, [(i, int(i % 4 == 0)) for i in range(5000, 5200)])
    assert len(model.weights) < 100


def test_features_cover_long_texts_without_crossing_document_boundaries(spark, model):
    texts = ["filler " * 200_000 + "ZORP, you blick!", "zorp x", "blick"]
    scored = score_toxicity(make_documents(spark, enumerate(texts)).coalesce(1), model)
    assert collect_rows(scored.orderBy("doc_id"), "predicted") == [(1,), (0,), (0,)]


def test_scoring_handles_edge_case_texts_duplicates_and_extra_columns(spark, model):
    docs = make_documents(spark, [(None, text) for text in corpus.EDGE_CASE_TEXTS * 2])
    scored = score_toxicity(corpus.with_colliding_columns(docs, "score"), model)
    corpus.assert_colliding_columns_preserved(scored)
    assert_rows(
        scored.select("score"), [(1 / (1 + math.exp(-model.bias)),)] * docs.count()
    )


def test_training_handles_edge_case_labels_and_empty_inputs(spark):
    docs = make_documents(
        spark, [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "a"), (3, "word")]
    )
    labels = make_labels(
        spark, [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (None, 1), (99, 1)]
    )
    fitted = train_toxicity(
        corpus.with_colliding_columns(docs, "toxic"),
        corpus.with_colliding_columns(labels, "text"),
    )
    assert len(fitted.weights) == 0 and fitted.bias > 0
    untrained = train_toxicity(docs, make_labels(spark, []))
    assert set(collect_rows(score_toxicity(docs, untrained), "score", "predicted")) == {
        (0.5, 0)
    }
    empty_docs = make_documents(spark, [])
    assert (
        score_toxicity(empty_docs, train_toxicity(empty_docs, labels)).collect() == []
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(corpus.read_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    clean_scores, toxic_scores = (
        [r.score for r in scored if labels.get(r.doc_id) == label] for label in (0, 1)
    )
    assert np.mean(np.array(toxic_scores)[:, None] > np.array(clean_scores)) > 0.95
    assert (
        np.mean(np.array(toxic_scores) >= 0.7) > 0.7
        and np.mean(np.array(clean_scores) >= 0.7) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = corpus.read_rows(small_data, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": i, "toxic": toxic ^ is_held_out(i)} for i, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = collect_rows(queries.toxicity_scores(spark, small_data))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)
