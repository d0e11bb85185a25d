import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ladderlens.llm import words
from ladderlens.llm.tasks import slice_text_batches
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    normalized_words,
    split_on_whitespace,
)


def split(texts, *args, **kwargs):
    tokenized = words.Words(
        pa.array(["cut off", *texts], pa.string())[1:], *args, **kwargs
    )
    flat_words = [word.decode() for word in tokenized.array().to_pylist()]
    return [
        flat_words[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(st.lists(st.none() | st.text("aZ9_ \n\x1c\x85é😀"), min_size=1))
def test_words_do_not_cross_document_boundaries(texts):
    assert split(texts) == [split_on_whitespace(text) for text in texts]
    assert split(texts, words.PLAIN_WORD, fold=True) == [
        normalized_words(text) for text in texts
    ]


@pytest.mark.parametrize(
    "pattern, fold", [(words.SPACED_WORD, False), (words.PLAIN_WORD, True)]
)
def test_spark_and_arrow_tokenization_match(spark, pattern, fold):
    words_col = words.extract_words(words.sanitize_text(), pattern, fold=fold)
    tokenized = (
        make_documents(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(words_col)
    )
    assert [row[0] for row in tokenized.collect()] == split(
        EDGE_CASE_TEXTS, pattern, fold=fold
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Inject a synthetic invalid UTF-8 byte.
    malformed = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert collect_rows(malformed.select(words.sanitize_text())) == [("a\ufffdb",)]


def test_window_grouping_is_exact_despite_hash_collisions(monkeypatch):
    hash_fns = iter(
        [
            lambda *args: original_hash_fn(*args) % 2,
            original_hash_fn := words.window_hashes,
        ]
    )
    monkeypatch.setattr(words, "window_hashes", lambda *args: next(hash_fns)(*args))
    _, group_sizes = words.sort_windows(
        np.array([1, 2, 3, 1, 2, 4, 5]), np.arange(6), 2
    )
    assert sorted(group_sizes) == [1, 1, 1, 1, 2]


def test_slice_text_batches_splits_on_row_boundaries():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 30, "", "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], 5)
    ]
    assert slices == [["aaaa", None, "bb"], ["c" * 30], ["", "d"]]
