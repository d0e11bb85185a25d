"""Internal consistency checks for the published statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import normalize_name
from ladderlens.functions.usage import round_for_comparison, usage_pct
from ladderlens.operators.attributes import is_valid_entry, total_weight_agg
from ladderlens.operators.joins import salted_join, with_group_total
from ladderlens.operators.ranking import argmax
from ladderlens.operators.selection import summarise_per_attribute, explode_attribute
from ladderlens.sources.scratch import materialize

KEYED_ATTRIBUTES = ("abilities", "items", "moves")


def reported_usage_gaps(facts: DataFrame) -> DataFrame:
    """Compare each file's reported usage with the usage computed from its counts.

    Gaps are in percentage points, reported minus computed, over the rows that have both. A large
    ``mean_gap`` suggests an incorrect battle count, and an isolated large gap a bad entity record.
    """
    gap = F.col("usage_reported") * 100 - usage_pct(F.col("usage_ratio"))
    by_file = facts.filter(gap.isNotNull()).groupBy("source_file")
    return by_file.agg(
        F.count("*").alias("n_compared"),
        F.avg(gap).alias("mean_gap"),
        F.max(F.abs(gap)).alias("largest_gap"),
        argmax("entity", round_for_comparison(F.abs(gap))).alias("worst_entity"),
    )


def stray_keys(facts: DataFrame) -> DataFrame:
    """Find the ability, item and move keys that are not stored in normalized form.

    Move history lookups match only the ``normal_key``, so they miss these entries. ``share`` is
    their fraction of all entries with the same normalized key.
    """

    def aggregate_totals(entries: DataFrame) -> DataFrame:
        return entries.groupBy("name").agg(
            F.count("*").alias("n_entries"), total_weight_agg()
        )

    keys = summarise_per_attribute(facts, KEYED_ATTRIBUTES, aggregate_totals)
    keys = materialize(keys.withColumn("normal_key", normalize_name("name")))
    group_cols = ["attribute", "normal_key"]
    return (
        with_group_total(keys, group_cols, "n_entries", "n_alike", spread_by="name")
        .filter(F.col("name") != F.col("normal_key"))
        .withColumn("share", F.col("n_entries") / F.col("n_alike"))
        .select("attribute", "name", "normal_key", "n_entries", "total_weight", "share")
    )


def nature_map_gaps(facts: DataFrame) -> DataFrame:
    """Compare each entity's published nature distribution with the one implied by its spread keys.

    Only facts with both maps are compared. ``gap`` is the total variation distance, from 0 to 1:
    the fraction of weight that would have to be reassigned for the distributions to match.
    """
    comparable = facts.filter((F.size("natures") > 0) & (F.size("spreads") > 0))
    published = comparable.select(
        "entity", F.explode("natures").alias("nature", "weight")
    )
    implied = explode_attribute(comparable, "natures", keep=["entity"])

    def prepare_weights(entries: DataFrame, name: str) -> DataFrame:
        return entries.filter(is_valid_entry("nature")).withColumnRenamed(
            "weight", name
        )

    def weight_share(name: str) -> Column:
        return F.zeroifnull(name) / F.col(f"{name}_weight")

    sums = [F.sum(name).alias(name) for name in ("published", "implied")]
    natures = materialize(
        prepare_weights(published, "published")
        .unionByName(prepare_weights(implied, "implied"), allowMissingColumns=True)
        .groupBy("entity", "nature")
        .agg(*sums)
    )
    entity_totals = natures.groupBy("entity").agg(*sums).dropna()
    entity_totals = entity_totals.toDF("entity", "published_weight", "implied_weight")
    gap = F.sum(F.abs(weight_share("published") - weight_share("implied"))) / 2
    joined = salted_join(natures, entity_totals, ["entity"], spread_by="nature")
    return joined.groupBy(*entity_totals.columns).agg(gap.alias("gap"))
