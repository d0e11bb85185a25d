"""Helpers for building small test inputs and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.datasets import SCHEMAS


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def fact(entity: str, period: str = "2024-01", **columns) -> dict:
    return {
        "entity": entity,
        "period": period,
        "source_file": f"{period}_main.json",
        **columns,
    }


def make_facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "usage_facts", list(rows))


def make_links(spark: SparkSession, weights: dict[tuple[str, str], float]) -> DataFrame:
    schema = pa.schema(
        {"entity": pa.string(), "teammate": pa.string(), "weight": pa.float64()}
    )
    links = [
        dict(zip(schema.names, (*edge, weight))) for edge, weight in weights.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(links, schema))


def make_snapshot_json(battles: int | None = 10, **counts: int) -> str:
    """Return snapshot JSON with the given raw count for each entity."""
    data = {entity: {"Raw count": count} for entity, count in counts.items()}
    return json.dumps({"info": {"number of battles": battles}, "data": data})


def write_files(directory: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables of a dataset."""
    # By default DuckDB would spill into the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, ordered: bool = False
):
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(arrow_to_tuples(actual), arrow_to_tuples(expected), ordered)


def assert_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
):
    """Assert that rows are equal, allowing a small tolerance for floating-point values."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [... if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
