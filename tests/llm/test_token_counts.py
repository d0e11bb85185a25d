import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderlens.llm import queries
from ladderlens.llm.token_counts import count_tokens_per_text, count_tokens
from ladderlens.llm.transducer import CountingTransducer, extract_merge_rules
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return tokenizer_dir / queries.COUNTING_MODEL


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def transducer(model):
    return CountingTransducer(extract_merge_rules(model.read_bytes()))


def assert_counts(transducer, reference_tokenizer, texts, *chunk_chars):
    actual = count_tokens_per_text(
        transducer, pa.array(texts, pa.string()), *chunk_chars
    )
    assert actual.tolist() == [len(ids) for ids in reference_tokenizer.encode(texts)]


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a=-\r\n"), min_size=1), st.integers(1, 20))
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    transducer, library, texts, chunk_chars
):
    assert_counts(transducer, library, texts, chunk_chars)


def test_handles_merges_across_piece_boundaries(transducer, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(rng.randrange(len(library))) for _ in range(1500)]
    assert_counts(
        transducer, library, ["".join(rng.sample(pieces, 6)) for _ in range(1500)]
    )


def test_handles_character_runs_with_long_range_state_dependencies(transducer, library):
    rng = random.Random(0)
    mixed_runs = "".join(rng.choice(" -=*a") * rng.randrange(900) for _ in range(200))
    assert_counts(
        transducer,
        library,
        [" " * 100_003, "x" + "-" * 100_001, "ab" * 9999, mixed_runs],
    )


def test_clearing_transition_cache_does_not_change_counts(transducer, library):
    transducer.forget()
    assert transducer.n_transitions == 0
    assert_counts(transducer, library, ["The quick brown fox"])


def test_handles_edge_case_texts_duplicate_rows_extra_columns_and_token_limit(
    spark, model, library
):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "a b"),
        (None, "a b"),
        (9, "a b c"),
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "n_tokens", "n_bytes"
    )
    corpus.assert_colliding_columns_preserved(
        result := count_tokens(docs, str(model), limit=2)
    )
    sizes = [
        (i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows
    ]
    actual = collect_rows(result, "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert_rows(actual, [(*size, size[2] > 2) for size in sizes])


def test_handles_empty_input(spark, model):
    assert count_tokens(corpus.make_documents(spark, []), str(model)).collect() == []


def test_report_matches_sentencepiece_counts(spark, medium_data, library):
    rows = corpus.read_rows(medium_data, "documents", "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in rows
    ]
    expected = [(*size, size[2] > 4096) for size in sizes]
    assert_rows(queries.token_counts(spark, medium_data), expected)
