"""Tests for quality filtering. All low-quality sample lines are synthetic."""

from pyspark.sql import functions as F

from ladderlens.llm import queries
from ladderlens.llm.quality import assess_quality
from tests.helpers import executed_plan, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents, random_words

ARTICLE = " ".join(random_words("article", 80)) + "."
JUNK = {
    "navigation": "Home | News | About us | Contact.",
    "boilerplate": "This site uses cookies.",
    "unpunctuated": "cheap shoes best shoes",
    "overpunctuated": "win*** big$$$ now.",
    "shouted": "READ THIS RIGHT NOW.",
    "stuttered": "Buy buy buy buy buy now. now. now. now.",
}


def collect_quality_results(spark, texts, *columns, **options):
    result = assess_quality(make_documents(spark, enumerate(texts)), **options)
    return collect_rows(result.orderBy("doc_id"), *columns)


def test_each_rule_removes_matching_line_and_preserves_article(spark):
    texts = [f"{line}\n{ARTICLE}" for line in JUNK.values()]
    assert collect_quality_results(
        spark, texts, "broken_rules", "clean_text", "lost_chars", "kept"
    ) == [
        ([rule], ARTICLE, len(line.replace(" ", "")), True)
        for rule, line in JUNK.items()
    ]


def test_preserves_prose_in_any_script(spark):
    text = f'{ARTICLE}\r\n\nShe said "OK."\n\nNo.\nNo.\n你好。\nIt rose by 5% in the USA. See below\n'
    assert collect_quality_results(
        spark, [text], "clean_text", "n_dup_lines", "kept"
    ) == [(text, 1, True)]


def test_deduplicates_long_lines_keeping_first_occurrence(spark):
    line = "Share this with a friend."
    actual = collect_quality_results(
        spark, [f"{line}\n{ARTICLE}\n{line}\n{line}"], "clean_text", "n_dup_lines"
    )
    assert actual == [(f"{line}\n{ARTICLE}", 2)]


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    texts = ["abcde.\nwxyz", "abcde.\nvwxyz"]
    actual = collect_quality_results(
        spark, texts, "word_chars", "lost_chars", "base_failed", "kept", min_words=1
    )
    assert actual == [(10, 4, False, True), (11, 5, False, False)]


def test_enforces_base_length_and_repetition_thresholds(spark):
    ngram = random_words("eight", 8)
    texts = [
        random_words(1, 19),
        random_words(1, 20),
        ngram + random_words(2, 37) + ngram,
        ngram + random_words(2, 38) + ngram,
    ]
    texts = [" ".join(f"{word}." for word in words) for words in texts]
    actual = collect_quality_results(
        spark, texts, "n_repeat_words", "base_failed", "kept"
    )
    assert actual == [
        (0, True, False),
        (0, False, True),
        (16, True, False),
        (16, False, True),
    ]


def test_handles_edge_case_texts(spark):
    actual = collect_quality_results(
        spark, corpus.EDGE_CASE_TEXTS, "n_words", "word_chars", "n_repeat_words", "kept"
    )
    tokenized = [corpus.split_on_whitespace(text) for text in corpus.EDGE_CASE_TEXTS]
    assert actual == [
        (len(w), len("".join(w)), len(w) * (len(w) > 99), False) for w in tokenized
    ]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = make_documents(spark, [(None, ARTICLE)] * 2).coalesce(1)
    corpus.assert_colliding_columns_preserved(
        result := assess_quality(corpus.with_colliding_columns(docs, "kept"))
    )
    assert collect_rows(result, "n_repeat_words", "kept") == [(0, True)] * 2
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_report_matches_sql_and_quality_labels(spark, medium_data):
    result = queries.quality_verdicts(spark, medium_data)
    corpus.assert_agrees_with_sql(result, medium_data, queries.QUALITY_VERDICTS_SQL)
    assert "Exchange" not in executed_plan(result)
    labelled_df = result.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    by_label = labelled_df.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
