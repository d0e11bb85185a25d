"""Team cores: the highest-weight triangles of mutual teammates."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.graph.links import mutual_pairs
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import ranking_order, top_n
from ladderlens.sources.scratch import materialize, materialize_with_metrics

MEMBER_COLUMNS = ("entity_a", "entity_b", "entity_c")
WEIGHT_BUCKETS_PER_DOUBLING = 4
PAIR_GROWTH_FACTOR = 8


def strongest_cores(links: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` triangles by ``strength``, the minimum weight of their six links.

    The pairs above a weight threshold contain every triangle above that strength. The search
    therefore starts with the highest-weight pairs and lowers the threshold only until it finds
    ``n`` triangles. The result is exact, and most low-weight pairs are normally never joined.
    """
    bucket = F.floor(F.log2("weight") * WEIGHT_BUCKETS_PER_DOUBLING)
    pairs = materialize(mutual_pairs(links).withColumn("grade", bucket))
    order = ranking_order("strength", *MEMBER_COLUMNS)
    for min_bucket in _iter_bucket_thresholds(pairs, PAIR_GROWTH_FACTOR * n):
        top_cores = top_n(
            _find_triangles(pairs.filter(F.col("grade") >= min_bucket)), order, n
        )
        top_cores, metrics = materialize_with_metrics(top_cores, found=F.count("*"))
        if metrics["found"] >= n:
            return top_cores.orderBy("rank")
    return top_n(_find_triangles(pairs), order, n)


def _iter_bucket_thresholds(pairs: DataFrame, target_count: int) -> Iterator[int]:
    """Yield descending bucket thresholds, each covering several times as many pairs as the last."""
    # Safe to collect: the range of a double allows at most 8,400 buckets.
    histogram = sorted(pairs.groupBy("grade").count().collect(), reverse=True)
    cumulative_count = 0
    for bucket, count in histogram[:-1]:
        cumulative_count += count
        if cumulative_count >= target_count:
            yield bucket
            target_count = cumulative_count * PAIR_GROWTH_FACTOR


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Return each triangle once, with its sorted members and its ``strength``.

    Edges are oriented from the lower-degree node to the higher-degree one. For m edges this bounds
    the out-degree by sqrt(2m), which avoids enumerating all pairs of a hub's neighbours.
    """
    degrees = pairs.select(F.explode(F.array("low", "high"))).groupBy("col").count()
    pairs = salted_join(
        pairs, degrees.toDF("low", "low_degree"), ["low"], spread_by="high"
    )
    pairs = salted_join(
        pairs, degrees.toDF("high", "high_degree"), ["high"], spread_by="low"
    )
    is_low_to_high = F.col("low_degree") <= F.col("high_degree")
    endpoints = F.when(is_low_to_high, F.array("low", "high")).otherwise(
        F.array("high", "low")
    )
    oriented_edges = materialize(
        pairs.select(endpoints[0].alias("tail"), endpoints[1].alias("head"), "weight")
    )

    ab_edges = oriented_edges.toDF("a", "b", "ab")
    bc_edges = oriented_edges.toDF("b", "c", "bc")
    paths = salted_join(ab_edges, bc_edges, ["b"], spread_by="a")
    members = F.sort_array(F.array("a", "b", "c"))
    return paths.join(oriented_edges.toDF("a", "c", "ac"), ["a", "c"]).select(
        *(members[index].alias(name) for index, name in enumerate(MEMBER_COLUMNS)),
        F.least("ab", "bc", "ac").alias("strength"),
    )
