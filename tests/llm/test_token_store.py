import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladderlens.llm import dac, queries, token_encoder
from ladderlens.llm.token_files import (
    TokenFile,
    read_token_store,
    read_tokens_at,
    write_token_store,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "e",
    "Σ",
    "İ",
    "'s",
    "'",
    "S",
    "1",
]
FRAGMENTS += [".", ",", "…", "<|endoftext|>", "<|EndOfText|>"]


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return tokenizer_dir / queries.STORE_TOKENIZER


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_file(str(definition))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return token_encoder.TokenEncoder(definition.read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 20)), st.integers(1, 300))
def test_dac_round_trip_and_random_access(values, repeats):
    values = np.array(values * repeats, np.uint32)
    codes = dac.DirectlyAddressableCodes(dac.encode(values))
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.take(np.arange(len(values))[::-1]), values[::-1])


def test_dac_compresses_small_values_and_rejects_bad_index_or_truncation():
    encoded = dac.encode(np.array([3] * 9900 + [60_000] * 100, np.uint32))
    assert encoded.nbytes * 8 / 10_000 < 3.5
    with pytest.raises(IndexError):
        dac.DirectlyAddressableCodes(encoded).take([10_000])
    with pytest.raises(ValueError, match="cut off"):
        dac.DirectlyAddressableCodes(encoded[:-1])


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.goes_by_words and encode_texts(encoder, texts) == [
        ids_of(text) for text in texts
    ]


def test_word_cache_overflow_preserves_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(token_encoder, "_KEPT_WORDS", 20)
    for text in (" ".join(corpus.random_words(seed, 700, 400)) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("a  b\n", add_special_tokens=False)
        .ids
    )
    assert encode_texts(token_encoder.TokenEncoder(tokenizer_json), ["a  b\n", ""]) == [
        expected,
        [],
    ]


def test_store_round_trips_edge_cases_in_order_and_by_position(
    spark, tmp_path, definition, ids_of
):
    rows = [
        (-4, "first"),
        (-4, "first"),
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "last"),
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows[::-1]), "start", "ids"
    )
    store_dir = str(tmp_path / "store [1]")
    manifest = write_token_store(
        docs, store_dir, str(definition), end_id=2, file_tokens=10
    )
    # Simulate an orphan file left by a failed task.
    (tmp_path / "store [1]" / "tokens-000000-0000-lost.dac").write_bytes(b"cut off!")

    stored = read_token_store(spark, store_dir).orderBy("start").collect()
    expected = [[*ids_of(text), 2] for _, text in rows]
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start for row in stored] == [
        0,
        *itertools.accumulate(map(len, expected[:-1])),
    ]

    token_stream = list(itertools.chain(*expected))
    positions = spark.range(-7, len(token_stream) + 20, 7).toDF("position")
    assert manifest.count() > 1
    assert_rows(
        read_tokens_at(positions, store_dir), list(enumerate(token_stream))[::7]
    )
    with pytest.raises(ValueError, match="no token file"):
        TokenFile(f"file:{store_dir}", "tokens-000000-0000-lost.dac")


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path, definition):
    write_token_store(
        corpus.make_documents(spark, []), str(tmp_path), str(definition), end_id=2
    )
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_store(
            corpus.make_documents(spark, []), str(tmp_path), str(definition), end_id=2
        )


def test_stored_token_checksums_match_reference_tokenizer(spark, small_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        corpus.read_rows(small_data, "documents", "doc_id", "text")
    ):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, small_data), expected)
