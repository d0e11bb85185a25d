"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import assert_rows, arrow_to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Élan ÉLAN élan İ K ß\u00a0no-break\u2003wide 😀 \x00 e\u0301",
    "<s> </s> <|endoftext|> <|ENDOFTEXT|> it's 1234",
    "x" * 70_000,
    "again " * 30_000,
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "row id variant node size bucket spans tokens weight digest label key col a.b".split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_typed_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_typed_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table)


def with_colliding_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Add map columns whose names collide with internal columns and the given output columns."""
    names = (*COLLIDING_COLUMNS, *output_columns)
    return rows.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in names}
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert [row[name] for name in COLLIDING_COLUMNS] == [
        {name: 1} for name in COLLIDING_COLUMNS
    ]


def random_words(seed: object, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010FFFF]+", lowercase_ascii(text))


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def assert_agrees_with_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the result matches a DuckDB query on the columns the query returns."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).to_arrow_table()
    actual = result.select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
