"""Teammate recommendations: link prediction on the teammate graph.

Entities are grouped into *circles* by their most distinctive teammate. A candidate's score is the
estimated probability that a member of the entity's circle links to it. Estimates from small circles
are noisy, so they are smoothed towards the global probability across all entities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.functions.usage import round_for_comparison
from ladderlens.graph.links import Graph, synergy, teammate_graph, teammate_links
from ladderlens.operators.joins import salted_join
from ladderlens.operators.ranking import (
    ranking_order,
    argmax,
    with_row_number,
    top_n_per_group,
)
from ladderlens.sources.scratch import materialize_with_metrics

# Strength of the global prior, as a pseudo-count of circle members.
PRIOR_MEMBERS = 20


def recommend_and_evaluate(facts: DataFrame, test_from: str, n: int = 5) -> DataFrame:
    """Train on periods before ``test_from`` and flag recommendations found in the test periods."""
    is_train = F.col("period") < test_from
    recommendations = recommend_teammates(teammate_graph(facts.filter(is_train)), n)
    test_links = teammate_links(facts.filter(~is_train))
    return recommendations.join(test_links, ["entity", "teammate"], "left").select(
        *recommendations.columns, F.col("weight").isNotNull().alias("confirmed")
    )


def recommend_teammates(graph: Graph, n: int = 5) -> DataFrame:
    """For each entity with links, return the top ``n`` candidates it is not yet linked to.

    Candidates are ranked once per circle and once globally. An entity with d teammates excludes
    only those and itself, so its top ``n`` are within the first d + n + 1 of the two rankings. The
    cost therefore scales with the number of links, while the result matches exhaustive scoring.
    """
    members, metrics = materialize_with_metrics(
        _summarize_neighbourhoods(graph), n_entities=F.count("*")
    )
    # Include all names so that entities with no incoming links are also candidates.
    all_names = graph.names.select(F.col("entity").alias("teammate"))
    mentions = graph.links.unionByName(all_names, allowMissingColumns=True)
    probability = F.count("entity") / max(metrics["n_entities"], 1)
    priors = mentions.groupBy("teammate").agg(
        (PRIOR_MEMBERS * probability).alias("votes")
    )
    global_ranking = with_row_number(
        priors, [], ranking_order("votes", "teammate"), "place"
    )

    circle_links = graph.look_up(graph.links, members, "entity", spread_by="teammate")
    counts = circle_links.groupBy("circle", "teammate").count()
    votes = graph.look_up(counts, priors, "teammate", spread_by="circle").select(
        "circle", "teammate", (F.col("count") + F.col("votes")).alias("votes")
    )
    circle_ranking = with_row_number(
        votes, ["circle"], ranking_order("votes", "teammate"), "place"
    )

    rank = F.explode(F.sequence(F.lit(1), F.col("n_teammates") + n + 1))
    candidate_ranks = members.select("entity", "circle", rank.alias("place"))
    candidates = (
        salted_join(
            candidate_ranks, circle_ranking, ["circle", "place"], spread_by="entity"
        )
        .unionByName(
            salted_join(candidate_ranks, global_ranking, ["place"], spread_by="entity")
        )
        .filter(F.col("entity") != F.col("teammate"))
        .groupBy("entity", "teammate")
        .agg(F.max("votes").alias("votes"))
        .join(graph.links, ["entity", "teammate"], "left_anti")
    )
    best = top_n_per_group(
        candidates, ["entity"], ranking_order("votes", "teammate"), n
    )
    sizes = graph.look_up(
        members, members.groupBy("circle").count(), "circle", spread_by="entity"
    )
    score = F.col("votes") / (F.col("count") + PRIOR_MEMBERS)
    return best.join(sizes, "entity").select(
        "entity", "rank", "teammate", score.alias("score")
    )


def _summarize_neighbourhoods(graph: Graph) -> DataFrame:
    """Return each entity's teammate count and its most distinctive teammate (its ``circle``)."""
    circle = argmax("teammate", round_for_comparison(F.col("share") * F.log("lift")))
    by_entity = synergy(graph).groupBy("entity")
    return by_entity.agg(circle.alias("circle"), F.count("*").alias("n_teammates"))
