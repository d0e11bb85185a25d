"""Sparse vector representations of each entity's moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_vectors(weights: DataFrame) -> DataFrame:
    """Return one row per entity with its sorted ``moves`` and their L2-normalized ``weights``.

    A vector has one entry per distinct move, so it does not grow with the entity's number of facts.
    Weights are divided by the maximum weight before squaring to prevent overflow.
    """
    collected = weights.groupBy("entity").agg(
        F.sort_array(F.collect_list(F.struct("move", "weight"))).alias("entries"),
        F.max("weight").alias("heaviest"),
    )
    relative_weights = F.transform(
        "entries.weight", lambda weight: weight / F.col("heaviest")
    )
    norm = F.sqrt(F.aggregate("relative", F.lit(0.0), lambda acc, x: acc + x * x))
    scaled = collected.withColumn("relative", relative_weights)
    # The explode stops the optimizer from inlining the norm and recomputing it for every weight.
    return scaled.withColumn("length", F.explode(F.array(norm))).select(
        "entity",
        F.col("entries.move").alias("moves"),
        F.transform("relative", lambda weight: weight / F.col("length")).alias(
            "weights"
        ),
    )
