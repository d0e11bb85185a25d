"""Compare each entity's move distribution with the overall distribution and with its own history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.periods import previous_period_value, extract_year
from ladderlens.functions.usage import round_for_comparison
from ladderlens.operators.attributes import is_valid_entry
from ladderlens.operators.joins import salted_join, with_group_total
from ladderlens.operators.ranking import ranking_order, argmax, top_n_per_group
from ladderlens.operators.selection import filter_valid_months, explode_attribute
from ladderlens.sources.scratch import materialize, materialize_with_metrics


def move_weights(facts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Sum the positive weights of each named move, grouped by the ``by`` columns."""
    valid_entries = explode_attribute(facts, "moves", keep=by).filter(
        is_valid_entry("move")
    )
    return valid_entries.groupBy(*by, "move").agg(F.sum("weight").alias("weight"))


def signature_moves(facts: DataFrame, n: int = 3) -> DataFrame:
    """Return each entity's ``n`` most distinctive moves relative to overall move usage.

    ``share`` is the move's fraction of the entity's weight, and ``lift`` is that share divided by
    the move's share across all entities. Moves with a lift above 1 are ranked by
    ``share * log(lift)``, so a rare move needs a substantial share to rank first.
    """
    weights, metrics = materialize_with_metrics(
        move_weights(facts), whole=F.sum("weight")
    )
    with_totals = with_group_total(
        weights, ["entity"], "weight", "of_entity", spread_by="move"
    )
    popularity = (F.sum("weight") / F.lit(metrics["whole"])).alias("popularity")
    moves = (
        salted_join(
            with_totals,
            weights.groupBy("move").agg(popularity),
            ["move"],
            spread_by="entity",
        )
        .withColumn("share", F.col("weight") / F.col("of_entity"))
        .withColumn("lift", F.col("share") / F.col("popularity"))
        .filter(round_for_comparison("lift") > 1)
    )
    score = round_for_comparison(F.col("share") * F.log("lift"))
    top_moves = top_n_per_group(moves, ["entity"], ranking_order(score, "move"), n)
    return top_moves.select("entity", "rank", "move", "share", "lift")


def moveset_drift(facts: DataFrame) -> DataFrame:
    """Measure the year-over-year change in each entity's move distribution, from 0 to 1.

    ``drift`` is the fraction of weight that shifted to other moves. ``rising_move`` is the move
    whose share grew most, or null if none grew. A year is excluded if the entity has no moves in
    the previous year.
    """
    with_year = filter_valid_months(facts).withColumn("year", extract_year("period"))
    weights = materialize(move_weights(with_year, by=["entity", "year"]))
    yearly_totals = (
        weights.groupBy("entity", "year")
        .agg(F.sum("weight").alias("of_year"))
        .withColumn(
            "has_past", previous_period_value("of_year", "year", ["entity"]).isNotNull()
        )
    )
    previous_share = F.zeroifnull(
        previous_period_value("share", "year", ["entity", "move"])
    )
    gains = (
        salted_join(weights, yearly_totals, ["entity", "year"], spread_by="move")
        .withColumn("share", F.col("weight") / F.col("of_year"))
        .withColumn("gain", F.greatest(F.col("share") - previous_share, F.lit(0.0)))
        .filter("has_past")
    )
    gain = round_for_comparison("gain")
    return gains.groupBy("entity", "year").agg(
        F.count("*").alias("n_moves"),
        F.sum("gain").alias("drift"),
        F.when(F.max(gain) > 0, argmax("move", gain)).alias("rising_move"),
    )
