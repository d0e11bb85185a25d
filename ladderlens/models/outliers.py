"""Outlier detection for misnamed or corrupt stored files.

Entity popularity changes over time, so the entities in a file indicate which period it is from.
The model estimates how often each entity is listed around each month relative to its baseline.
Additional data quality metrics detect signs of a failed download or load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlens.functions.maps import n_entries
from ladderlens.functions.periods import is_month, month_number
from ladderlens.functions.usage import (
    TEAMS_PER_BATTLE,
    round_for_comparison,
    implied_battles,
)
from ladderlens.operators.joins import salted_join
from ladderlens.operators.selection import filter_valid_months
from ladderlens.sources.scratch import materialize

OUTLIER_THRESHOLD = 4.0

# Per-file metrics (higher is more anomalous), each mapped to the minimum standard deviation assumed
# for valid files. Most are exactly 0 in nearly all files, so their observed spread is unreliable.
MEASURES = {
    "unlike_month": 1.0,
    "bad_period": 0.1,
    "missing_values": 0.1,
    "impossible_ratios": 0.02,
    "repeated_rows": 0.1,
    "mixed_battles": 0.02,
}

# Number of months on either side of a month in the rolling window.
NEARBY_MONTHS = 3
# Additive smoothing for listing counts, which limits the influence of rare entities.
PRIOR_LISTING_COUNT = 0.3
# Fraction of a valid file's entities that are assumed to appear regardless of the period.
BACKGROUND_WEIGHT = 0.05

_FILE_COLUMNS = ["source_file", "period"]
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def unusual_snapshots(
    facts: DataFrame, unusual_score: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return one row per stored file and period with its metrics and outlier score.

    ``unlike_month`` is the log odds that the file's entities come from a random month rather than
    its own, and is negative if the file matches its period. ``missing_values``,
    ``impossible_ratios`` and ``repeated_rows`` are fractions of its rows, and ``mixed_battles`` is
    positive if the rows imply different battle counts.

    Each metric is standardized by its median and spread across all files. ``score`` is the largest
    robust z-score, floored at 0, and ``reason`` names the metric that produced it.
    """
    listings = materialize(_aggregate_listings(facts))
    files = materialize(
        _data_quality_metrics(listings).join(
            _period_mismatch_scores(listings), _FILE_COLUMNS, "left"
        )
    )
    clipped_metrics = files.select(
        *(F.greatest(name, F.lit(0.0)).alias(name) for name in MEASURES)
    )
    quartiles = clipped_metrics.approxQuantile(
        list(MEASURES), [0.25, 0.5, 0.75], 0.0001
    )
    z_scores = [
        F.struct(
            _positive_robust_z_score(name, values).alias("score"),
            F.lit(name).alias("reason"),
        )
        for name, values in zip(MEASURES, quartiles)
    ]
    max_z_score = F.greatest(*z_scores)
    return files.select(
        *_FILE_COLUMNS,
        "n_rows",
        max_z_score["score"].alias("score"),
        (max_z_score["score"] >= unusual_score).alias("is_unusual"),
        F.when(max_z_score["score"] > 0, max_z_score["reason"]).alias("reason"),
        *MEASURES,
    )


def _positive_robust_z_score(metric: str, quartiles: list[float]) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    scale = max((q3 - q1) / _NORMAL_IQR, MEASURES[metric])
    return F.greatest((F.col(metric) - median) / scale, F.lit(0.0))


def _aggregate_listings(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per file and entity, keeping only the columns the metrics need."""
    ratio = F.col("usage_ratio")
    battles = implied_battles()
    return facts.groupBy(*_FILE_COLUMNS, "entity").agg(
        F.count("*").alias("n_rows"),
        F.count_if(ratio.isNull() | (n_entries() == 0)).alias("n_missing"),
        F.count_if(~ratio.between(0, TEAMS_PER_BATTLE)).alias("n_impossible"),
        F.min(battles).alias("least_battles"),
        F.max(battles).alias("most_battles"),
    )


def _data_quality_metrics(listings: DataFrame) -> DataFrame:
    n_rows = F.sum("n_rows")
    battle_mismatch = 1 - F.try_divide(F.min("least_battles"), F.max("most_battles"))
    return listings.groupBy(*_FILE_COLUMNS).agg(
        n_rows.alias("n_rows"),
        (~is_month("period")).cast("double").alias("bad_period"),
        (F.sum("n_missing") / n_rows).alias("missing_values"),
        (F.sum("n_impossible") / n_rows).alias("impossible_ratios"),
        (1 - F.count("*") / n_rows).alias("repeated_rows"),
        F.zeroifnull(round_for_comparison(battle_mismatch)).alias("mixed_battles"),
    )


def _period_mismatch_scores(listings: DataFrame) -> DataFrame:
    """Sum the surprisals per file, omitting files whose period is not a valid month."""
    surprisals = _listing_surprisals(listings)
    scored = salted_join(
        listings, surprisals, ["entity", "period"], spread_by="source_file"
    )
    return scored.groupBy(*_FILE_COLUMNS).agg(F.sum("surprise").alias("unlike_month"))


def _listing_surprisals(listings: DataFrame) -> DataFrame:
    """Score how unexpected it is for a file from a given period to list each entity.

    The score is the log ratio of the entity's time-independent expected frequency to its observed
    frequency around that period. All counts are leave-one-out, so no file biases its own score.
    """

    def leave_one_out_counts(
        counts: DataFrame, prefix: str, *partition_cols: str
    ) -> DataFrame:
        overall = Window.partitionBy(*partition_cols)
        nearby = overall.orderBy(month_number("period")).rangeBetween(
            -NEARBY_MONTHS, NEARBY_MONTHS
        )
        return counts.select(
            *partition_cols,
            "period",
            (F.sum("count").over(nearby) - 1).alias(f"{prefix}_nearby"),
            (F.sum("count").over(overall) - 1).alias(f"{prefix}_ever"),
        )

    dated = filter_valid_months(listings)
    entities = leave_one_out_counts(
        dated.groupBy("entity", "period").count(), "listed", "entity"
    )
    # With one row per month, this is small enough for a global window and a broadcast.
    months = leave_one_out_counts(
        dated.select(*_FILE_COLUMNS).distinct().groupBy("period").count(), "files"
    )
    expected = F.col("listed_ever") * F.zeroifnull(
        F.try_divide("files_nearby", "files_ever")
    )
    lift = (F.col("listed_nearby") + PRIOR_LISTING_COUNT) / (
        expected + PRIOR_LISTING_COUNT
    )
    surprisal = -F.log(BACKGROUND_WEIGHT + (1 - BACKGROUND_WEIGHT) * lift)
    scored = entities.join(F.broadcast(months), "period")
    return scored.select("entity", "period", surprisal.alias("surprise"))
