"""Schemas for each stage of the pipeline, from published snapshots to stored facts.

A *snapshot* is one ladder's statistics for one month, published as a JSON file. It is parsed into
*documents* (a header and a map from entity to statistics), and each document is flattened into
*facts*, one per entity.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Case-sensitive field names in the snapshot format. ENTITY_FIELDS maps each fact column to its
# source field.
BATTLES_FIELD = "number of battles"
ENTITY_FIELDS = {
    "raw_count": "Raw count",
    "usage_reported": "Usage",
    "abilities": "Abilities",
    "items": "Items",
    "moves": "Moves",
    "teammates": "Teammates",
    "natures": "Nature",
    "spreads": "Spreads",
}

STAT_COLUMNS = tuple(ENTITY_FIELDS)
MAP_COLUMNS = ("abilities", "items", "moves", "teammates", "natures", "spreads")

STATS_SCHEMA = StructType(
    [
        StructField("raw_count", LongType()),
        StructField("usage_reported", DoubleType()),
        *(
            StructField(column, MapType(StringType(), DoubleType()))
            for column in MAP_COLUMNS
        ),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("entity", StringType()),
        *STATS_SCHEMA.fields,
        StructField("usage_ratio", DoubleType()),
        StructField("period", StringType()),
        StructField("source_file", StringType()),
    ]
)


def document_schema(
    stat_columns: Sequence[str] = STAT_COLUMNS, *, published: bool = False
) -> StructType:
    """Build the document schema for ``stat_columns``, using internal or published field names."""
    header_schema = StructType(
        [StructField(BATTLES_FIELD if published else "battles", LongType())]
    )
    entity_schema = StructType(
        [
            StructField(
                ENTITY_FIELDS[name] if published else name, STATS_SCHEMA[name].dataType
            )
            for name in stat_columns
        ]
    )
    return (
        StructType()
        .add("info", header_schema)
        .add("data", MapType(StringType(), entity_schema))
    )


REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("source_file", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        *document_schema().fields,
    ]
)

ARCHIVE_SCHEMA = "path string, modified_at timestamp_ntz, content string"

REQUEST_SCHEMA = (
    "request_id bigint, kind string, subject string, entities array<string>, "
    "start_period string, end_period string, top_n int"
)
