import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from ladderlens.llm import queries
from ladderlens.llm.token_files import read_token_store
from ladderlens.sources.scratch import materialize
from tests.helpers import assert_rows, collect_rows
from tests.llm import corpus
from tests.test_lost_executors import simulate_executor_loss


def make_article(seed):
    return " ".join(corpus.random_words(seed, 120)) + "."


def write_data_set(spark, directory, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.lit(0),
    }
    docs = corpus.make_documents(spark, rows).withColumns(metadata_columns)
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs = corpus.with_colliding_columns(docs, "kept", "n_words", "topic", "rate")
    docs.write.parquet(f"{directory}/documents.parquet")
    items = corpus.make_typed_df(
        spark, [(1, make_article("exam"))], item_id=pa.int64(), text=pa.string()
    )
    items.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rows = [(i, make_article(i)) for i in range(40)] + list(
        enumerate(corpus.EDGE_CASE_TEXTS, 100)
    )
    rows += [
        (0, make_article(0)),
        (50, make_article(1)),
        (51, make_article(2) + " More."),
        (None, make_article("x")),
    ]
    rows += [
        (52, f"Home | News\n{make_article(52)}"),
        (53, f"{make_article(53)} {make_article('exam')[:90]}"),
    ]
    return write_data_set(spark, tmp_path_factory.mktemp("planted"), rows)


@pytest.fixture(scope="module")
def outputs(spark, planted):
    docs = queries.read_table(spark, planted, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, planted))
    return results


def test_each_stage_removes_expected_documents(outputs):
    clean_ids = [*range(40), 52, None]
    expected = {
        "quality_rules": [*clean_ids, 53, 0, 50, 51],
        "near_dedup": [*clean_ids, 53],
        "decontamination": clean_ids,
    }
    for stage, ids in expected.items():
        assert_rows(outputs[stage].select("doc_id"), [(doc_id,) for doc_id in ids])
    sampled_rows = collect_rows(outputs["mixing"], "doc_id")
    assert 10 < len(sampled_rows) < 32 and {
        doc_id for (doc_id,) in sampled_rows
    } <= set(clean_ids)
    assert_rows(outputs["token_output"].select("doc_id"), sampled_rows)


def test_cleans_text_and_preserves_input_schema(spark, planted, outputs):
    cleaned_df = outputs["decontamination"].filter("doc_id = 52")
    assert collect_rows(cleaned_df, "text", "n_chars") == [
        (make_article(52), len(make_article(52)))
    ]
    for result in list(outputs.values())[:-1]:
        assert result.dtypes == queries.read_table(spark, planted, "documents").dtypes


def test_pipeline_recovers_from_executor_loss(
    spark, planted, outputs, monkeypatch, tmp_path
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = corpus_pipeline.run(spark, planted, str(tmp_path))
    assert_rows(result, collect_rows(outputs["token_output"]))
    assert read_token_store(spark, str(tmp_path)).count() == outputs["mixing"].count()


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_set(spark, tmp_path, [])).collect() == []
    )
