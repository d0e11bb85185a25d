"""Pre-load validation of snapshot files.

The input has one row of ``source_file`` and ``content`` per file, from a folder or an archive.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from ladderlens.functions.maps import entry_count, entry_count_or_zero, array_sum
from ladderlens.functions.periods import is_month, period_from_filename
from ladderlens.operators.documents import has_zero_battles
from ladderlens.operators.joins import salted_join
from ladderlens.schemas import ENTITY_FIELDS
from ladderlens.sources.scratch import materialize
from ladderlens.sources.snapshots import (
    decode_files,
    parse_files,
    replace_non_object_elements,
)


def with_status(decoded: DataFrame) -> DataFrame:
    """Add each decoded file's ``status`` and ``n_rows``, the number of facts it produces.

    The status is the first of these that applies:

    ``empty``: the file contains only whitespace.
    ``corrupt``: the content is not a single JSON object or a single array of objects.
    ``no_data``: no document contains an entity.
    ``zero_battles``: a document has 0 battles and is skipped.
    ``bad_period``: the filename does not start with a month. This and later statuses load in full.
    ``partial``: a value has the wrong type and is loaded as null.
    ``no_header``: a document has no battle count, so its ratios are null.
    ``ok``: none of the above.
    """
    documents = F.col("documents")
    no_entries = F.forall(
        documents, lambda document: entry_count_or_zero(document["data"]) == 0
    )
    status = (
        F.when(F.col("is_blank"), "empty")
        .when(documents.isNull(), "corrupt")
        .when(no_entries, "no_data")
        .when(F.exists(documents["info"], has_zero_battles), "zero_battles")
        .when(~is_month(period_from_filename("source_file")), "bad_period")
        .when(F.col("has_fault"), "partial")
        .when(F.exists(documents["info"]["battles"], F.isnull), "no_header")
        .otherwise("ok")
    )
    n_rows = F.zeroifnull(array_sum(F.transform(documents, _count_facts), "bigint"))
    return decoded.withColumns({"status": status, "n_rows": n_rows})


def file_statuses(files: DataFrame) -> DataFrame:
    """Return each file's expected load status and row count. See :func:`with_status`."""
    return with_status(decode_files(files)).select("source_file", "status", "n_rows")


def document_summaries(files: DataFrame) -> DataFrame:
    """Return the battle count, entity count and totals for each document.

    An invalid JSON file produces one row of nulls, as does an array element that is not an object.
    """
    decoded = decode_files(
        replace_non_object_elements(files), ["raw_count", "usage_reported"]
    )
    has_content = ~F.col("is_blank") & ~entry_count("documents").eqNullSafe(0)
    documents = decoded.filter(has_content).select(
        "source_file", F.inline_outer("documents")
    )
    stats = F.map_values("data")
    return documents.select(
        "source_file",
        "info.battles",
        entry_count("data").alias("n_entities"),
        array_sum(stats["raw_count"], "bigint").alias("total_count"),
        array_sum(stats["usage_reported"], "double").alias("total_reported"),
    )


def field_drift(files: DataFrame) -> DataFrame:
    """Detect schema drift by listing all observed entity fields, including those the load drops.

    ``declared_as`` is the schema field that matches case-insensitively, or null if there is none.
    """
    variant_schema = StructType().add("data", MapType(StringType(), VariantType()))
    field_names = F.map_keys(F.col("value").try_cast("map<string,variant>"))
    fields = (
        parse_files(files, variant_schema)
        .select("source_file", F.inline("documents"))
        .select("source_file", F.explode("data"))
        .select("source_file", F.explode(field_names).alias("field_name"))
    )
    declared_fields = F.create_map(
        *(
            F.lit(text)
            for name in ENTITY_FIELDS.values()
            for text in (name.lower(), name)
        )
    )
    ascii_lower = F.translate(
        "field_name", string.ascii_uppercase, string.ascii_lowercase
    )
    period = period_from_filename("source_file")
    return (
        fields.groupBy("field_name", "source_file")
        .count()
        .groupBy("field_name")
        .agg(
            F.try_element_at(declared_fields, ascii_lower).alias("declared_as"),
            F.sum("count").alias("n_entries"),
            F.count("*").alias("n_files"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
        )
    )


def reconcile(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each file as ``pending``, ``loaded`` or ``table_only``, and identify duplicates.

    Among files with identical content, the one modified earliest is the original. Contents are
    compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    digests = materialize(files.select("source_file", "modified_at", digest))
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "source_file")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select("digest", F.col("first.source_file").alias("original"))
    )
    source_files = salted_join(
        digests, originals, ["digest"], "left", spread_by="source_file"
    )
    stored_counts = facts.groupBy("source_file").agg(F.count("*").alias("stored_rows"))
    state = (
        F.when(F.col("stored_rows").isNull(), "pending")
        .when(F.col("digest").isNull(), "table_only")
        .otherwise("loaded")
    )
    return source_files.join(stored_counts, "source_file", "full").select(
        "source_file",
        state.alias("state"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        F.nullif("original", "source_file").alias("copy_of"),
    )


def _count_facts(document: Column) -> Column:
    return F.when(
        ~has_zero_battles(document["info"]), entry_count_or_zero(document["data"])
    )
