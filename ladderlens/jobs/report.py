"""Build cleaned facts and a monthly report from an archive of raw snapshots."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import normalize_name
from ladderlens.operators.attributes import is_valid_entry, total_weight_agg
from ladderlens.operators.documents import flatten
from ladderlens.operators.ranking import argmax
from ladderlens.operators.selection import ATTRIBUTES, explode_attribute
from ladderlens.operators.usage import mean_usage_pct
from ladderlens.sources.archive import archived_snapshots
from ladderlens.sources.scratch import cached
from ladderlens.sources.snapshots import read_documents
from ladderlens.sources.table import PERIOD_LAYOUT, Table, require_different_paths

_KEY_COLUMNS = ["period", "name_key"]
_LAYOUT = dataclasses.replace(PERIOD_LAYOUT, sorted_by="name_key", split_by="name_key")


def report_archive(
    archive: DataFrame, facts_path: str, quarantine_path: str, report_path: str
) -> DataFrame:
    """Write an archive's cleaned facts and monthly report, and return the report.

    Facts without a name, count or battles are quarantined with their source file and rejection
    reason. Valid facts get a normalized ``name_key`` shared by all spellings of an entity.
    A rerun overwrites all three tables.
    """
    require_different_paths(
        archive.sparkSession, facts_path, quarantine_path, report_path
    )
    rejection_reason = (
        F.when(F.col("name_key") == "", "empty_name")
        .when(F.col("raw_count").isNull(), "null_count")
        .when(F.zeroifnull("battles") <= 0, "no_battles")
    )
    facts = flatten(read_documents(archived_snapshots(archive)), keep=["battles"])
    facts = facts.withColumn("name_key", normalize_name("entity"))
    with cached(
        facts.withColumn("reason", rejection_reason).drop("battles")
    ) as with_reason:
        _overwrite_and_read(with_reason.filter("reason IS NOT NULL"), quarantine_path)
        valid_facts = _overwrite_and_read(
            with_reason.filter("reason IS NULL").drop("reason"), facts_path
        )
    return _overwrite_and_read(monthly_report(valid_facts), report_path)


def monthly_report(facts: DataFrame) -> DataFrame:
    """Return usage and the top teammate, item and move per period and ``name_key``.

    Names are normalized, and only positive weights are included. ``teammate_share`` is the top
    teammate's fraction of the total teammate weight, excluding the entity itself.
    """
    report = facts.groupBy(*_KEY_COLUMNS).agg(
        F.sum("raw_count").alias("total_count"), mean_usage_pct()
    )
    for attribute in ("teammates", "items", "moves"):
        report = report.join(
            _top_attribute_values(facts, attribute), _KEY_COLUMNS, "left"
        )
    return report.drop("item_share", "move_share")


def _top_attribute_values(facts: DataFrame, attribute: str) -> DataFrame:
    col_name = ATTRIBUTES[attribute]
    entries = explode_attribute(facts, attribute, keep=_KEY_COLUMNS).withColumn(
        "name", normalize_name(col_name)
    )
    if attribute == "teammates":
        entries = entries.filter(F.col("name") != F.col("name_key"))
    totals = (
        entries.filter(is_valid_entry())
        .groupBy(*_KEY_COLUMNS, "name")
        .agg(total_weight_agg())
    )
    return totals.groupBy(*_KEY_COLUMNS).agg(
        argmax("name", "total_weight").alias(f"top_{col_name}"),
        (F.max("total_weight") / F.sum("total_weight")).alias(f"{col_name}_share"),
    )


def _overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema, _LAYOUT)
    table.replace(df)
    return table.read()
