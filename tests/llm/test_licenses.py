import random

import pytest

from ladderlens.llm import queries
from ladderlens.llm.license_templates import TEMPLATES, LicenseTemplate
from ladderlens.llm.licenses import license_idf, scan_licenses
from tests.helpers import assert_rows, executed_plan, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, normalized_words


def collect_license_results(spark, texts, *columns):
    return collect_rows(
        scan_licenses(make_documents(spark, enumerate(texts))).orderBy("doc_id"),
        *columns,
    )


def test_counts_and_locates_base_phrases(spark):
    texts = [
        "MIT\nLicense, or (cc-BY) or mit license",
        "the mit licenses; cc é by; submit license",
    ]
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert collect_license_results(spark, texts, *columns) == [
        (8, 3, 0, 6, "cc-by,mit", "cc-by,mit", 1.0),
        (8, 0, None, None, "", "", 0.0),
    ]


def test_notice_matching_requires_key_phrases_but_tolerates_other_edits(spark):
    # These are synthetic variations of a public license notice.
    prefix = "Redistribution and use in source and binary forms"
    texts = [
        f"{prefix}, with or without modification, are permitted provided that the following "
        "conditions are met",
        f"{prefix}, modified or not, are permitted",
        f"{prefix}, with or without modification, are not permitted",
        f"{prefix} {'and so on ' * 9} are permitted",
        "Licensed under CC BY-NC 4.0.",
    ]
    exact, edited, negated, long_gap, variant = collect_license_results(
        spark, texts, "labels", "score"
    )
    assert exact == ("bsd", 1.0) and edited[0] == "bsd" and 0.2 < edited[1] < 0.8
    assert negated == long_gap == ("", 0.0)
    assert variant == ("cc-by,cc-by-nc", 1.0)


@pytest.mark.parametrize("seed", [0, 1])
def test_index_finds_all_matches_regardless_of_idf(spark, seed):
    rng = random.Random(seed)
    phrases = ["a", "a a", "a b a", "c b", "b c a b"]
    templates = [LicenseTemplate(phrase, f"{{{phrase}}}") for phrase in phrases]
    rows = [(i, " ".join(rng.choices("abc", k=i))) for i in range(40)]
    idf = {word: rng.random() for word in "abc"}
    result = scan_licenses(make_documents(spark, rows), templates, idf)
    result = result.selectExpr("doc_id", "inline(matches)")
    expected = [
        (doc_id, start, phrase)
        for doc_id, text in rows
        for phrase in phrases
        for start in range(doc_id)
        if text[2 * start :].startswith(phrase)
    ]
    assert_rows(result.select("doc_id", "start", "label"), expected)


def test_idf_uses_document_frequency_not_term_frequency(spark):
    idf = license_idf(
        make_documents(spark, [(1, "by gnu gnu gnu"), (2, "By"), (3, None)])
    )
    assert idf["by"] < idf["gnu"] < idf["apache"]
    assert idf.keys() == {word for template in TEMPLATES for word in template.words}


def test_handles_edge_case_texts_and_many_matches(spark):
    actual = collect_license_results(
        spark, [*corpus.EDGE_CASE_TEXTS, "mit license " * 20_000], "n_words", "n_base"
    )
    assert actual == [
        *((len(normalized_words(text)), 0) for text in corpus.EDGE_CASE_TEXTS),
        (40_000, 20_000),
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = corpus.with_colliding_columns(
        make_documents(spark, [(None, "cc by")] * 2), "labels", "score"
    )
    corpus.assert_colliding_columns_preserved(result := scan_licenses(docs))
    assert collect_rows(result, "doc_id", "labels") == [(None, "cc-by")] * 2
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "some words {...}")


def test_report_matches_sql_without_python_udfs_or_shuffle(spark, medium_data):
    result = queries.license_labels(spark, medium_data)
    corpus.assert_agrees_with_sql(result, medium_data, queries.LICENSE_LABELS_SQL)
    assert not any(
        keyword in executed_plan(result)
        for keyword in ("Python", "Exchange", "from_json")
    )
