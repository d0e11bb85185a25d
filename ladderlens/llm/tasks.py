"""Helpers for running vectorized code over a DataFrame's text in slices of bounded size."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 2 << 20

_ROW_BYTES = 256


def slice_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices smaller than ``slice_bytes`` plus one row."""
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, stop in itertools.pairwise([*slice_starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from slice_batch(batch, row_sizes, slice_bytes)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through a generator, buffering fewer rows when ``text`` is long."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(
            row for chunk in slice_text_batches(batches) for row in chunk.to_pylist()
        ):
            buffer.append(row)
            buffer_size += _ROW_BYTES + len(row.get("text", ""))
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def apply_arrow_udf(
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: pa.Schema,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to slices of ``text`` and other inputs, returning a struct column."""

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_in_slices(rows: pa.Array) -> pa.Array:
        slices = slice_text_batches(
            [pa.RecordBatch.from_struct_array(rows)], slice_bytes
        )
        results = [pa.record_batch(dict(compute(chunk)), schema) for chunk in slices]
        return pa.concat_batches(results).to_struct_array()

    # Mark it nondeterministic, or Spark runs it once to filter on a field and again for the rest.
    return compute_in_slices.asNondeterministic()(F.struct(*inputs))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_column = temp_column_name()
    rows = rows.withColumn(temp_column, struct)
    field_names = rows.schema[temp_column].dataType.names
    return rows.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and add results derived from helper columns."""
    temp_column = temp_column_name()
    results = F.struct(*(column.alias(name) for name, column in columns.items()))
    return with_struct_fields(
        rows.select("row.*", results.alias(temp_column)), F.col(temp_column)
    ).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


class WorkerCache:
    """Builds an expensive object from a broadcast once per Python worker, for reuse across tasks."""

    def __init__(self, spark: SparkSession, build: Callable, source: object):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]

    def destroy(self) -> None:
        self._shared.destroy()
