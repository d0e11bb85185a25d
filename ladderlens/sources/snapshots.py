"""Parse snapshot JSON with the declared schema.

The input has one row of ``source_file`` and ``content`` per file, from a folder, a stream or an
archive. Each file is parsed independently during the scan, so a malformed file affects no others.

A field that is missing or has the wrong case or type becomes null, and one weight of the wrong
type nulls its entire map. Text that is not exactly one JSON object, or one array of objects,
produces no documents.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ladderlens.schemas import STAT_COLUMNS, document_schema

_WHITE_SPACE = " \t\r\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Envelope keys are randomized so that file content cannot spoof them.
_VALUES, _TEXT, _AFTER_TEXT, _ENDED = (
    f"{name}_{secrets.token_hex(8)}" for name in ("values", "text", "after", "ended")
)


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap text in a JSON envelope that normalizes objects to arrays and adds an end marker.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect it, the
    text is embedded as the first of two map entries. Unless the text is exactly one value, the
    parsed map will not have the expected keys.
    """
    is_array = text.startswith("[")
    envelope_start = f'{{"{_VALUES}":{{"{_TEXT}":'
    envelope_end = f',"{_AFTER_TEXT}":[]}},"{_ENDED}":true}}'
    prefix = F.when(is_array, envelope_start).otherwise(f"{envelope_start}[")
    return F.concat(
        prefix, text, F.when(is_array, envelope_end).otherwise(f"]{envelope_end}")
    )


def _parse_envelope(text: Column, element_type: DataType) -> Column:
    envelope_schema = StructType().add(
        _VALUES, MapType(StringType(), ArrayType(element_type))
    )
    return F.from_json(
        _wrap_in_envelope(text), envelope_schema.add("fault", "string"), _STRICT_JSON
    )


def _unwrap_envelope(values: Column) -> Column:
    """Extract the envelope's payload, or null if the map does not have the expected keys."""
    return F.when(F.map_keys(values) == F.lit([_TEXT, _AFTER_TEXT]), values[_TEXT])


def _is_json(text: Column) -> Column:
    return F.from_json(_wrap_in_envelope(text), f"{_ENDED} boolean", _STRICT_JSON)[
        _ENDED
    ]


def _strip_bom_and_whitespace(content: Column) -> Column:
    """Strip one leading byte order mark (BOM), then any surrounding whitespace."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    without_bom = F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
    return F.btrim(without_bom, F.lit(_WHITE_SPACE))


def parse_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file with the given document schema.

    Returns one row per file: ``source_file``, ``documents`` (null unless the file is valid),
    ``is_blank``, and ``has_fault`` (true if any content did not match the schema).
    """
    content, text = F.col("content"), F.col("text")
    has_bom = content.startswith(_BYTE_ORDER_MARK).alias("is_marked")
    # The generator blocks predicate pushdown, so downstream filters cannot cause a second parse.
    parsed_df = files_df.select(
        "source_file", has_bom, _strip_bom_and_whitespace(content).alias("text")
    ).select("*", F.inline(F.array(_parse_envelope(text, schema))))

    # The parser recovers from some syntax errors just as it does from type mismatches. The few
    # files flagged as corrupt are therefore parsed again to validate only their syntax.
    has_parse_error = F.col("fault").isNotNull()
    documents = _unwrap_envelope(F.col(_VALUES))
    is_single_value = text.startswith("[") | (F.size(documents) == 1)
    is_valid = (
        (~has_parse_error | _is_json(text))
        & is_single_value
        & F.forall(documents, F.isnotnull)
    )
    return parsed_df.select(
        "source_file",
        F.when(is_valid, documents).alias("documents"),
        ((text == "") & ~F.col("is_marked")).alias("is_blank"),
        has_parse_error.alias("has_fault"),
    )


def replace_non_object_elements(files_df: DataFrame) -> DataFrame:
    """Replace non-object elements with ``{}`` in files that contain a top-level JSON array."""

    def coerce_to_object(raw_element: Column, variant: Column) -> Column:
        return F.when(
            variant.try_cast("map<string,variant>").isNotNull(), raw_element
        ).otherwise("{}")

    text = _strip_bom_and_whitespace(F.col("content"))
    raw_elements, variants = (
        _unwrap_envelope(_parse_envelope(text, t)[_VALUES])
        for t in (StringType(), VariantType())
    )
    objects_json = F.array_join(
        F.zip_with(raw_elements, variants, coerce_to_object), ","
    )
    is_array = text.startswith("[") & _is_json(text)
    repaired_json = F.when(is_array, F.concat(F.lit("["), objects_json, F.lit("]")))
    return files_df.withColumn(
        "content", F.explode(F.array(F.coalesce(repaired_json, "content")))
    )


def decode_files(
    files_df: DataFrame, stat_columns: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Run :func:`parse_files` with the snapshot schema and rename fields to their internal names.

    Selecting fewer ``stat_columns`` lets the parser skip the rest, which is several times faster.
    """
    parsed_df = parse_files(files_df, document_schema(stat_columns, published=True))
    renamed_documents = F.col("documents").cast(
        ArrayType(document_schema(stat_columns))
    )
    return parsed_df.withColumn("documents", renamed_documents)


def read_documents(
    files_df: DataFrame, stat_columns: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Return one row of ``source_file``, ``info`` and ``data`` per document in the valid files."""
    return decode_files(files_df, stat_columns).select(
        "source_file", F.inline("documents")
    )
