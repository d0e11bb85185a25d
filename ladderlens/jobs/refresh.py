"""Refresh a fact table end to end and incrementally update its monthly totals.

The totals are partitioned like the facts, and each partition stores a digest of the files it was
aggregated from. Updates therefore do not depend on which job ran or whether it finished: only
months whose file set has changed are read and recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlens.jobs.load import load_folder
from ladderlens.jobs.maintain import compact_fragments, merge_revisions
from ladderlens.sources.table import Table, open_fact_table, require_different_paths

TOTALS_SCHEMA = (
    "period string, entity string, n_rows bigint, total_count bigint, mean_usage double, "
    "summed_from string"
)


def refresh(
    spark: SparkSession,
    folder: str,
    revisions: DataFrame,
    table_path: str,
    totals_path: str,
    merge_runs: int = 1,
) -> DataFrame:
    """Load new snapshots, merge revisions, compact the table and return the stored totals.

    The totals are updated after every step. Revisions are merged in ``merge_runs`` batches, so an
    interruption loses at most one batch of work. Rerun the job to recover.
    """
    if merge_runs < 1:
        raise ValueError("the feed needs at least one run")
    load_folder(spark, folder, table_path, skip_loaded=True)
    update_totals(spark, table_path, totals_path)
    batch_col = F.pmod(F.xxhash64("revision_id"), F.lit(merge_runs))
    for batch_id in range(merge_runs):
        merge_revisions(revisions.filter(batch_col == batch_id), table_path)
        update_totals(spark, table_path, totals_path)
    compact_fragments(spark, table_path)
    update_totals(spark, table_path, totals_path)
    return _prepare_totals_table(spark, totals_path).read().drop("summed_from")


def update_totals(spark: SparkSession, table_path: str, totals_path: str) -> int:
    """Recompute row count, total count and mean usage per period and entity in stale partitions."""
    require_different_paths(spark, table_path, totals_path)
    facts = open_fact_table(spark, table_path)
    totals = _prepare_totals_table(spark, totals_path)
    digest = F.bit_xor(F.xxhash64("file")).cast("string")
    # Safe to collect: both have one row per partition, and the layout bounds the partition count.
    current_digests = dict(facts.files().groupBy("partition").agg(digest).collect())
    stored_digests = (
        totals.read().select(totals.partition_name(), "summed_from").distinct()
    )
    stale = {
        partition
        for partition, _ in current_digests.items()
        ^ dict(stored_digests.collect()).items()
    }
    if not stale:
        return 0
    digest_map = F.str_to_map(
        F.lit(",".join(f"{name}:{current_digests.get(name)}" for name in stale))
    )
    by_entity = facts.read(stale).groupBy("period", "entity")
    aggregated = by_entity.agg(
        F.count("*").alias("n_rows"),
        F.sum("raw_count").alias("total_count"),
        F.avg("usage_ratio").alias("mean_usage"),
    )
    with_digest = aggregated.withColumn(
        "summed_from", digest_map[totals.partition_name()]
    )
    return totals.replace(with_digest, partitions=stale)


def _prepare_totals_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, StructType.fromDDL(TOTALS_SCHEMA)).prepare_for_writing()
