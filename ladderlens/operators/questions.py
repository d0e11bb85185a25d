"""Batched top-N queries, with each ranking limited to the depth its requests need."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import (
    Order,
    window_group_limit_threshold,
    top_n_per_group,
)
from ladderlens.sources.scratch import materialize_with_metrics

SHALLOW = 32
BOTTOMLESS = 2**31 - 1


def rank_to_depth(
    candidates: DataFrame, query_key: Sequence[str], order: Order
) -> DataFrame:
    """Return the top ``depth`` candidates for each query key, with their ``rank``.

    Spark pushes a rank limit below the shuffle only if the limit is a constant. Queries are
    therefore ranked in a few depth tiers, so an unbounded query does not slow down top-10 queries.
    """
    limits = sorted(
        {SHALLOW, window_group_limit_threshold(candidates.sparkSession), BOTTOMLESS}
    )
    tier_limit = F.coalesce(*(F.when(F.col("depth") <= n, n) for n in limits))
    candidates, metrics = materialize_with_metrics(
        candidates, needed=F.collect_set(tier_limit)
    )
    ranked_tiers = (
        top_n_per_group(candidates.filter(tier_limit == n), query_key, order, n)
        for n in sorted(metrics["needed"]) or [SHALLOW]
    )
    return functools.reduce(DataFrame.unionByName, ranked_tiers).filter("rank <= depth")


def top_n_per_request(
    requests: DataFrame, ranked: DataFrame, query_key: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``top_n`` ranked rows for its query key.

    Ranks are joined in buckets that double in size. A request therefore matches at most twice the
    rows it needs, even if another request needs a million rows of the same ranking.
    """
    request_buckets = requests.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _rank_bucket("top_n")))
    )
    bucketed_ranks = ranked.drop("depth").withColumn("page", _rank_bucket("rank"))
    joined = salted_join(
        request_buckets, bucketed_ranks, [*query_key, "page"], spread_by="request_id"
    )
    return joined.filter(F.col("rank") <= F.col("top_n"))


def _rank_bucket(rank_col: str) -> Column:
    return F.floor(F.log2(rank_col)).cast("int")
