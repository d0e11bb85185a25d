"""Suggest corrections for misspelled entity names in report requests.

The analyses match names exactly, so a typo produces an empty report. Two names are within edit
distance 1 if deleting a character from one, or from both at the same position, makes them equal.
Fuzzy matching is therefore an equi-join on deletion variants, with no pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.names import normalize_name
from ladderlens.operators.attributes import REPORTED_ATTRIBUTES
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import ranking_order, top_n_per_group
from ladderlens.sources.scratch import materialize, materialize_with_metrics

# Sentinel deletion position (``gap``) for the variant with no character deleted.
_NO_GAP = 0


def suggest_entity_names(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each requested name missing from the facts, with a ``suggestion`` if one exists.

    ``edits`` is the Levenshtein distance (at most 1), ignoring case, spaces and hyphens. Ties are
    broken in favour of the entity with the most facts.
    """
    known_entities, metrics = materialize_with_metrics(
        facts.groupBy("entity").count().withColumn("key", normalize_name("entity")),
        longest=F.zeroifnull(F.max(F.length("key"))),
    )
    frequency_order = ranking_order("count", "entity")
    candidates = top_n_per_group(
        _explode_deletion_variants(known_entities).drop("key"),
        ["gap", "rest"],
        frequency_order,
        1,
    )

    unmatched_names = _count_requested_names(requests).join(
        known_entities, F.col("typed") == F.col("entity"), "left_anti"
    )
    normalized_names = unmatched_names.withColumn("key", normalize_name("typed"))
    lookup_keys = _build_typo_lookup_keys(
        normalized_names.filter(F.length("key") <= metrics["longest"] + 1)
    )
    matches = salted_join(
        materialize(lookup_keys),
        materialize(candidates),
        ["gap", "rest"],
        spread_by="typed",
    )
    best_matches = top_n_per_group(matches, ["typed"], ["edits", *frequency_order], 1)
    return unmatched_names.join(best_matches, "typed", "left").select(
        "typed", "n_requests", F.col("entity").alias("suggestion"), "edits"
    )


def _count_requested_names(requests: DataFrame) -> DataFrame:
    kind = F.col("kind")
    names = F.when(kind.isin(*REPORTED_ATTRIBUTES), F.array("subject"))
    names = names.when(kind == "usage_trend", F.array_distinct("entities"))
    requested_names = requests.select(F.explode(names).alias("typed")).dropna()
    return requested_names.groupBy("typed").agg(F.count("*").alias("n_requests"))


def _explode_deletion_variants(names: DataFrame) -> DataFrame:
    """Return a row per deletion position (``gap``) in ``key``, with the remainder as ``rest``."""
    key, deletion_pos = F.col("key"), F.col("gap")
    return (
        names.filter(key != "")
        .withColumn("gap", F.explode(F.sequence(F.lit(_NO_GAP), F.length(key))))
        .withColumn(
            "rest",
            F.concat(F.left(key, deletion_pos - 1), F.substr(key, deletion_pos + 1)),
        )
    )


def _build_typo_lookup_keys(names: DataFrame) -> DataFrame:
    """Build the (``gap``, ``rest``) join keys that match names within one edit of each input."""

    def build_lookup_key(position: Column, variant_col: str, edits: Column) -> Column:
        return F.struct(
            position.alias("gap"),
            F.col(variant_col).alias("rest"),
            edits.alias("edits"),
        )

    deletion_pos = F.col("gap")
    substitution_key = build_lookup_key(
        deletion_pos, "rest", edits=F.when(deletion_pos == _NO_GAP, 0).otherwise(1)
    )
    insertion_key = build_lookup_key(F.lit(_NO_GAP), "rest", edits=F.lit(1))
    deletion_key = build_lookup_key(deletion_pos + 1, "key", edits=F.lit(1))
    return _explode_deletion_variants(names).select(
        "typed", F.inline(F.array(substitution_key, insertion_key, deletion_key))
    )
