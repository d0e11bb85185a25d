"""Data quality checks and cleaning for stored facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlens.functions.maps import all_weights, n_entries
from ladderlens.functions.names import (
    is_blank_name,
    ladder_from_filename,
    normalize_name,
)
from ladderlens.functions.periods import is_month, month_label, month_number
from ladderlens.functions.usage import TEAMS_PER_BATTLE
from ladderlens.operators.joins import fits_broadcast, lookup_join, salted_join
from ladderlens.operators.ranking import ranking_order, top_n_per_group
from ladderlens.operators.selection import filter_valid_months
from ladderlens.schemas import FACT_SCHEMA, MAP_COLUMNS
from ladderlens.sources.scratch import materialize


def audit(facts: DataFrame) -> DataFrame:
    """Count the rows and files that fail each quality check, including checks with no failures."""
    listings = materialize(_count_violations_per_listing(facts))
    orphan_counts = _count_orphan_teammate_rows(
        facts, listings.select("source_file", "entity")
    )
    violations = listings.drop("entity").unionByName(
        orphan_counts, allowMissingColumns=True
    )
    checks = violations.drop("source_file").columns
    per_file = violations.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in checks)
    )
    findings = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum(name)).alias("n_rows"),
            F.count_if(F.col(name) > 0).alias("n_files"),
        )
        for name in checks
    ]
    return per_file.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def _count_violations_per_listing(facts: DataFrame) -> DataFrame:
    """Count failing rows per file and entity, for checks that do not depend on other entities."""
    ratio = F.col("usage_ratio")
    checks = {
        "bad_period": ~is_month("period"),
        "empty_entity": F.col("entity") == "",
        "null_count": F.col("raw_count").isNull(),
        "bad_ratio": ratio.isNull() | ~ratio.between(0, TEAMS_PER_BATTLE),
        "empty_key": F.greatest(
            *(F.map_contains_key(name, "") for name in MAP_COLUMNS)
        ),
        "null_weight": F.size(F.array_compact(all_weights())) < n_entries(),
        "negative_weight": F.array_min(all_weights()) < 0,
    }
    return facts.groupBy("source_file", "entity").agg(
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in checks.items()
        ),
        F.when(F.count("*") > 1, F.count("*")).alias("repeated_key"),
    )


def _count_orphan_teammate_rows(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return partial counts, by file, of rows that reference a teammate with no row in that file.

    Rows have no unique ID. Rows in a file with the same teammates pass or fail together, so they
    are grouped by two hashes of the names (96 bits in total). The count for any one missing name
    is then the group's row count.
    """
    names = F.map_keys("teammates")
    group_cols = ["source_file", "long_hash", "short_hash"]
    hashed = facts.withColumns(
        {"long_hash": F.xxhash64(names), "short_hash": F.hash(names)}
    )
    references = hashed.select(*group_cols, F.explode(names).alias("entity"))
    orphans = references.join(listings, ["source_file", "entity"], "left_anti")
    per_name = orphans.groupBy(*group_cols, "entity").count()
    return (
        per_name.groupBy(*group_cols)
        .agg(F.max("count").alias("unlisted_teammate"))
        .drop(*group_cols[1:])
    )


def ladder_month_gaps(facts: DataFrame) -> DataFrame:
    """Find each range of missing months between a ladder's first and last month."""
    ladder = ladder_from_filename("source_file")
    month = month_number("period")
    files = filter_valid_months(facts).select("source_file", "period").distinct()
    ladder_files = files.filter(F.col("source_file").contains("_"))
    months = ladder_files.select(
        ladder.alias("ladder"), month.alias("month")
    ).distinct()
    next_month = F.lead("month").over(Window.partitionBy("ladder").orderBy("month"))
    gaps = months.select(
        "ladder",
        month_label(F.col("month") + 1).alias("first_missing"),
        month_label(next_month - 1).alias("last_missing"),
        (next_month - F.col("month") - 1).alias("n_months"),
    )
    return gaps.filter(F.col("n_months") > 0)


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Remove exact duplicate rows and record each row's number of occurrences in ``n_copies``.

    Maps are compared by their entries, regardless of order, which is expensive. Only files that
    repeat an entity can contain duplicates, so the other files skip the comparison as long as the
    list of candidate files is small enough to broadcast.
    """
    duplicate_keys = facts.groupBy("source_file", "entity").count().filter("count > 1")
    candidate_files = materialize(duplicate_keys.select("source_file").distinct())
    if not fits_broadcast(candidate_files):
        return _count_duplicates(facts)
    unique_rows = facts.join(F.broadcast(candidate_files), "source_file", "left_anti")
    candidates = facts.join(F.broadcast(candidate_files), "source_file", "left_semi")
    return _count_duplicates(candidates).unionByName(
        unique_rows.withColumn("n_copies", F.lit(1))
    )


def _count_duplicates(facts: DataFrame) -> DataFrame:
    sorted_entries = {name: F.sort_array(F.map_entries(name)) for name in MAP_COLUMNS}
    return (
        facts.withColumns(sorted_entries)
        .groupBy(*FACT_SCHEMA.names)
        .agg(F.count("*").alias("n_copies"))
        .withColumns({name: F.map_from_entries(name) for name in MAP_COLUMNS})
    )


def with_version_count(facts: DataFrame) -> DataFrame:
    """Add ``n_versions``, the number of rows with the same file and entity."""
    key = ["source_file", "entity"]
    # Nearly every key is unique. Excluding those keeps the lookup small.
    duplicate_keys = (
        facts.groupBy(*key)
        .agg(F.count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )
    with_counts = salted_join(facts, duplicate_keys, key, "left", spread_by="raw_count")
    return with_counts.fillna({"n_versions": 1})


def rejection_reason() -> Column:
    """Return the reason a fact is invalid for analysis, or null if it is valid."""
    return (
        F.when(is_blank_name("entity"), "empty_name")
        .when(F.col("raw_count").isNull(), "null_count")
        .alias("reason")
    )


def canonical_spellings(facts: DataFrame) -> DataFrame:
    """Map each entity spelling to its ``name_key`` and that key's most common spelling."""
    counts = facts.groupBy("entity").count()
    spellings = materialize(counts.withColumn("name_key", normalize_name("entity")))
    canonical = top_n_per_group(
        spellings, ["name_key"], ranking_order("count", "entity"), 1
    ).select("name_key", F.col("entity").alias("preferred"))
    return salted_join(spellings, canonical, ["name_key"], spread_by="entity").drop(
        "count"
    )


def canonicalize_entities(facts: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace each entity name with its canonical spelling from :func:`canonical_spellings`."""
    renames = spellings.filter(F.col("entity") != F.col("preferred")).select(
        "entity", "preferred"
    )
    joined = lookup_join(facts, renames, ["entity"], "left", spread_by="source_file")
    return joined.withColumn("entity", F.coalesce("preferred", "entity")).select(
        *facts.columns
    )
