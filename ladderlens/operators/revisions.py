"""Operators for the feed of snapshots that were re-fetched after the publisher changed them.

A revision is a document with a ``revision_id`` and a ``fetched_at`` timestamp. Revisions may arrive
late, duplicated or out of order. A file's revisions are ordered by fetch time, and on a tie the one
with the higher ID is newer.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.maps import entry_count_or_zero
from ladderlens.functions.periods import month_number, period_from_filename
from ladderlens.functions.usage import usage_pct
from ladderlens.operators.documents import is_usable, to_facts
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import with_row_number, top_n_per_group
from ladderlens.operators.usage import ratio_sums
from ladderlens.schemas import MAP_COLUMNS

REVISION_ORDER = ("fetched_at", "revision_id")
BACKFILL_MONTHS = 2


def latest_per_file(df: DataFrame) -> DataFrame:
    """Return one row per source file, taken from its latest revision."""
    latest_first = [F.desc(column) for column in REVISION_ORDER]
    return top_n_per_group(df, ["source_file"], latest_first, 1).drop("rank")


def latest_usable_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest usable revision of each file, deduplicated."""
    return latest_per_file(revisions.filter(is_usable()))


def filter_newer_revisions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming revisions (one per file) newer than every ``stored`` revision of that file."""
    version = F.struct(*REVISION_ORDER)
    stored_versions = latest_per_file(stored.select("source_file", *REVISION_ORDER))
    stored_versions = stored_versions.select("source_file", version.alias("stored"))
    is_newer = F.col("stored").isNull() | (version > F.col("stored"))
    return (
        incoming.join(stored_versions, "source_file", "left")
        .filter(is_newer)
        .drop("stored")
    )


def revision_changes(revisions: DataFrame) -> DataFrame:
    """List the entities added, removed or recounted between consecutive usable revisions."""
    # The struct distinguishes an entity with a null count from a missing entity.
    counts = F.transform_values(
        "data", lambda _, stats: F.struct(stats.raw_count.alias("count"))
    )
    usable = (
        revisions.filter(is_usable())
        .select("source_file", *REVISION_ORDER, counts.alias("counts"))
        .dropDuplicates(["revision_id"])
    )
    numbered = with_row_number(usable, ["source_file"], REVISION_ORDER, "position")
    predecessors = numbered.select(
        "source_file",
        (F.col("position") + 1).alias("position"),
        F.col("revision_id").alias("previous_id"),
        F.col("counts").alias("previous_counts"),
    )
    count_pairs = F.map_zip_with(
        "previous_counts",
        "counts",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    id_cols = ["revision_id", "previous_id", "source_file"]
    return (
        numbered.join(predecessors, ["source_file", "position"])
        .select(*id_cols, F.explode(count_pairs).alias("entity", "pair"))
        .select(
            *id_cols,
            "entity",
            _change_type(F.col("pair.old"), F.col("pair.new")).alias("change"),
            F.col("pair.old.count").alias("old_count"),
            F.col("pair.new.count").alias("new_count"),
        )
        .filter(F.col("change").isNotNull())
    )


def revision_impact(revisions: DataFrame, facts: DataFrame) -> DataFrame:
    """Preview how merging the revisions would affect each entity.

    Returns one row per entity that would lose or gain a fact, with its row count, total raw count
    and usage percentage before and after the merge.
    """

    def aggregate_by_file_and_entity(df: DataFrame) -> DataFrame:
        aggs = [
            F.count("*").alias("n_rows"),
            F.sum("raw_count").alias("count"),
            *ratio_sums(),
        ]
        return df.groupBy("source_file", "entity").agg(*aggs)

    def build_aggs(phase: str) -> list[Column]:
        n_rows, count, ratio_sum, n_ratios = (
            F.sum(F.when(F.col(phase), F.col(name)))
            for name in ("n_rows", "count", "ratio_sum", "n_ratios")
        )
        return [
            F.zeroifnull(n_rows).alias(f"rows_{phase}"),
            count.alias(f"count_{phase}"),
            usage_pct(F.try_divide(ratio_sum, n_ratios)).alias(f"pct_{phase}"),
        ]

    # The "before" and "after" flags mark when a row exists relative to the merge; default is true.
    without_maps = F.transform_values(
        "data", lambda _, stats: stats.dropFields(*MAP_COLUMNS)
    )
    latest = latest_usable_revisions(revisions.withColumn("data", without_maps))
    added = aggregate_by_file_and_entity(to_facts(latest)).withColumn(
        "before", F.lit(False)
    )
    revised_files = latest.select("source_file", F.lit(False).alias("after"))
    stored = salted_join(
        aggregate_by_file_and_entity(facts),
        revised_files,
        ["source_file"],
        "left",
        spread_by="entity",
    )
    is_affected = ~F.every(F.col("before") & F.col("after"))
    return (
        stored.unionByName(added, allowMissingColumns=True)
        .fillna(True)
        .groupBy("entity")
        .agg(
            *build_aggs("before"), *build_aggs("after"), is_affected.alias("is_touched")
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def fetches_per_day(revisions: DataFrame) -> DataFrame:
    """Count revisions, entities, unusable revisions and backfills per day, in batch or streaming.

    Duplicates can arrive arbitrarily late, so a streaming query must keep every revision ID in
    state indefinitely. No other per-revision data is kept in state.
    """
    fetch_month = F.year("fetched_at") * 12 + F.month("fetched_at") - 1
    age_in_months = fetch_month - month_number(period_from_filename("source_file"))
    fetches = revisions.select(
        "revision_id",
        F.to_date("fetched_at").alias("fetch_day"),
        entry_count_or_zero("data").alias("n_entities"),
        is_usable().alias("is_usable"),
        (age_in_months >= BACKFILL_MONTHS).alias("is_backfill"),
    )
    return (
        _deduplicate_within_batches(fetches)
        .dropDuplicates(["revision_id"])
        .groupBy("fetch_day")
        .agg(
            F.count("*").alias("n_revisions"),
            F.sum("n_entities").alias("n_entities"),
            F.count_if(~F.col("is_usable")).alias("n_unusable"),
            F.count_if("is_backfill").alias("n_backfills"),
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate a streaming DataFrame within each Arrow batch, before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step and would send every duplicate to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, df.schema) if df.isStreaming else df


def _change_type(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["count"].eqNullSafe(new["count"]), "recounted")
    )
