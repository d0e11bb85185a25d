"""Roles: clusters of entities that use similar moves."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlens.models.movesets import unit_vectors
from ladderlens.operators.joins import lookup_join, salted_join
from ladderlens.operators.moves import move_weights
from ladderlens.operators.ranking import with_row_number
from ladderlens.sources.scratch import cached, materialize, materialize_with_metrics


def moveset_clusters(
    facts: DataFrame, k: int = 8, attempts: int = 3, max_iterations: int = 1000
) -> DataFrame:
    """Cluster the entities' move vectors by k-means, keeping the best of several ``attempts``.

    Returns each entity's ``n_moves``, its ``cluster`` and its ``distance`` to the cluster's mean.
    Fails if the best attempt has not settled before ``max_iterations``.
    """
    weights = materialize(move_weights(facts))
    numbers = with_row_number(weights.select("move").distinct(), [], ["move"], "number")
    numbered = lookup_join(weights, numbers, ["move"], spread_by="entity")
    vectors, measured = materialize_with_metrics(
        unit_vectors(numbered.withColumn("move", (F.col("number") - 1).cast("int"))),
        n_moves=F.max(F.array_max("moves")) + 1,
    )
    if measured["n_moves"] is None:
        return _with_centroid_distances(vectors.withColumn("cluster", F.lit(0)))

    with cached(
        vectors.withColumn("features", _sparse_vector(measured["n_moves"]))
    ) as points:
        model = _fit_best_model(points, k, attempts, max_iterations)
        if model.summary.numIter >= max_iterations:
            raise RuntimeError(
                f"the clusters did not settle within {max_iterations} iterations"
            )
        members = materialize(model.transform(points).drop("features"))
    return _with_centroid_distances(members)


def _fit_best_model(
    points: DataFrame, k: int, attempts: int, max_iterations: int
) -> KMeansModel:
    """Fit from several random starts side by side, because each is a chain of short jobs."""

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, maxIter=max_iterations, seed=seed, predictionCol="cluster"
        ).fit(points)

    with ThreadPoolExecutor(attempts) as pool:
        return min(
            pool.map(fit, range(attempts)), key=lambda model: model.summary.trainingCost
        )


def _sparse_vector(size: int) -> Column:
    """An MLlib vector of ``moves`` and ``weights``. Its JSON form builds it without Python."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("moves").alias("indices"),
        F.col("weights").alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(fields.alias("vector"))), schema)["vector"]


def _with_centroid_distances(members: DataFrame) -> DataFrame:
    """Measure each member's distance to the mean of its cluster, visiting only its own moves."""
    entries = members.select(
        "entity",
        "cluster",
        F.inline(F.arrays_zip("moves", "weights")).alias("move", "weight"),
    )
    # Tables with one row per cluster are small enough to broadcast.
    sizes = F.broadcast(members.groupBy("cluster").count())
    centres = entries.join(sizes, "cluster").groupBy("cluster", "move")
    centres = centres.agg(F.sum(F.col("weight") / F.col("count")).alias("centre"))
    lengths = centres.groupBy("cluster").agg(
        F.sum(F.col("centre") ** 2).alias("centre_squared")
    )
    own_moves = F.sum((F.col("weight") - F.col("centre")) ** 2 - F.col("centre") ** 2)
    return (
        salted_join(entries, centres, ["cluster", "move"], spread_by="entity")
        .groupBy("entity", "cluster")
        .agg(F.count("*").cast("int").alias("n_moves"), own_moves.alias("own_moves"))
        .join(F.broadcast(lengths), "cluster")
        .withColumn(
            "squared",
            F.greatest(F.col("centre_squared") + F.col("own_moves"), F.lit(0.0)),
        )
        .select("entity", "n_moves", "cluster", F.sqrt("squared").alias("distance"))
    )
