"""Transformations that flatten decoded snapshot documents into facts.

A document row has ``source_file``, ``info`` and ``data``. Header fields stay on each row when the
entities are exploded, so flattening any number of documents requires no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.maps import entry_count_or_zero
from ladderlens.functions.periods import period_from_filename
from ladderlens.functions.usage import usage_ratio


def has_zero_battles(info: Column) -> Column:
    """Check whether the header's battle count is zero. A null count is not treated as zero."""
    return info["battles"].eqNullSafe(0)


def is_usable() -> Column:
    """Check whether a document produces at least one fact."""
    return (entry_count_or_zero("data") > 0) & ~has_zero_battles(F.col("info"))


def explode_entities(documents: DataFrame) -> DataFrame:
    """Explode ``data`` into one row per entry, with ``battles``, ``entity`` and ``stats``."""
    other_cols = [name for name in documents.columns if name not in ("info", "data")]
    return documents.select(
        *other_cols, "info.battles", F.explode("data").alias("entity", "stats")
    )


def to_facts(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten documents into facts, skipping documents with zero battles.

    If the battle count is missing, the facts are kept with a null ratio. ``keep`` lists additional
    columns to pass through: ``battles``, or any column of the documents.
    """
    return flatten(documents.filter(~has_zero_battles(F.col("info"))), keep)


def flatten(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten like :func:`to_facts`, but keep zero-battle documents, which get a null ratio."""
    return explode_entities(documents).select(
        "entity",
        "stats.*",
        usage_ratio("stats.raw_count", "battles").alias("usage_ratio"),
        period_from_filename("source_file").alias("period"),
        "source_file",
        *keep,
    )
