"""Tests comparing graph algorithms with brute-force results on topologies missing from the sample data."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from ladderlens.graph.archetypes import team_archetypes
from ladderlens.graph.cores import strongest_cores
from ladderlens.graph.influence import influence
from ladderlens.graph.links import Graph, teammate_links
from ladderlens.graph.reach import hops_from, partner_groups
from ladderlens.graph.teams import build_teams
from ladderlens.operators import joins
from ladderlens.plans import dataset
from tests.helpers import assert_rows, fact, make_facts, make_links, collect_rows


@pytest.fixture(params=["broadcast", "salted"])
def both_joins(request, monkeypatch):
    """Run a test with both broadcast joins and the salted fallback for lookups too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def make_symmetric_weights(pairs, weight=1.0):
    return {edge: weight for a, b in pairs for edge in ((a, b), (b, a))}


def test_links_require_positive_weight_and_distinct_nonempty_names(spark):
    facts = make_facts(
        spark,
        fact("A", teammates={"A": 1, "": 1, "B": 2, "C": -1, "D": None, "E": 0}),
        fact("A", teammates={"B": -5, "C": 3}),
        fact("", teammates={"A": 1}),
        fact("B"),
    )
    assert_rows(teammate_links(facts), [("A", "B", 2.0), ("A", "C", 3.0)])


def assert_exact_influence(spark, weights):
    n = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
    )
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )

    links = {
        (f"E{a}", f"E{b}"): float(weights[a, b]) for a, b in zip(*weights.nonzero())
    }
    scores = dict(collect_rows(influence(Graph(make_links(spark, links)))))
    assert scores == pytest.approx(
        {f"E{index}": expected[index] for index in range(n)}, rel=1e-7
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.usefixtures("both_joins")
def test_influence_matches_exact_pagerank(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 50, (24, 24)) * (rng.random((24, 24)) < 0.3)
    weights[:, 0] = 60
    weights[-4:] = 0
    np.fill_diagonal(weights, 0)
    assert_exact_influence(spark, weights)


@pytest.mark.parametrize("targets", [[1, 0], [1, None], [1, 2, 3, 4, 5, 6, 7, 3, 9, 8]])
def test_influence_converges_with_cycles_and_dangling_nodes(spark, targets):
    adjacency = [[target == node for node in range(len(targets))] for target in targets]
    assert_exact_influence(spark, np.array(adjacency, int))


@pytest.mark.usefixtures("both_joins")
def test_long_partner_chain_forms_one_connected_component(spark):
    chain = [f"E{index:03}" for index in range(70)]
    random.Random(2).shuffle(chain)
    links = make_symmetric_weights([*itertools.pairwise(chain), ("X", "Y")]) | {
        ("Fan", "X"): 9.0
    }
    expected = [(name, "E000", 70) for name in chain]
    expected += [("X", "X", 2), ("Y", "X", 2), ("Fan", "Fan", 1)]
    assert_rows(partner_groups(Graph(make_links(spark, links))), expected)


def test_partner_groups_require_mutual_top_k_neighbors(spark):
    links = make_symmetric_weights([("Hub", "A"), ("Hub", "B"), ("Hub", "C")])
    groups = partner_groups(Graph(make_links(spark, links)), favourites=2)
    assert_rows(groups, [("A", "A", 3), ("B", "A", 3), ("Hub", "A", 3), ("C", "C", 1)])


def test_hops_from_traverses_directed_links_without_depth_limit(spark):
    tail = ["D", *(f"T{index}" for index in range(10))]
    links = {
        ("S", "A"): 1,
        ("S", "B"): 1,
        ("S", "C"): 1,
        ("A", "B"): 9,
        ("Back", "S"): 1,
    }
    links |= {("A", "D"): 1, ("B", "D"): 5, ("C", "D"): 5, ("T9", "S"): 1}
    links |= dict.fromkeys(itertools.pairwise(tail), 1)
    expected = [
        ("S", 0, None),
        ("A", 1, "S"),
        ("B", 1, "S"),
        ("C", 1, "S"),
        ("D", 2, "B"),
    ]
    expected += [
        (name, hops, parent)
        for hops, (parent, name) in enumerate(itertools.pairwise(tail), 3)
    ]
    assert_rows(hops_from(make_links(spark, links), "S"), expected)


@pytest.mark.parametrize("n", [1, 7, 10_000])
def test_strongest_cores_ignores_high_weight_links_outside_triangles(spark, n):
    rng = random.Random(3)
    names = [f"E{index:02}" for index in range(20)]
    pairs = itertools.permutations(names, 2)
    links = {edge: rng.randint(1, 40) for edge in pairs if rng.random() < 0.7}
    links |= make_symmetric_weights(
        (("Hub", f"Leaf{index}") for index in range(60)), weight=1000
    )

    triples = [
        (
            -min(links.get(edge, 0) for edge in itertools.permutations(triple, 2)),
            *triple,
        )
        for triple in itertools.combinations(names, 3)
    ]
    top_triangles = [triple for triple in sorted(triples) if triple[0]][:n]
    expected = [
        (rank, *triple, -neg_min_weight)
        for rank, (neg_min_weight, *triple) in enumerate(top_triangles, 1)
    ]
    assert_rows(strongest_cores(make_links(spark, links), n), expected, ordered=True)


@pytest.mark.usefixtures("both_joins")
def test_archetypes_recover_planted_communities_despite_hub(spark):
    rng = random.Random(4)
    communities = [{f"{prefix}{index}" for index in range(14)} for prefix in "ABCD"]
    names = sorted(set().union(*communities))
    links = {
        (a, b): rng.randint(5, 50) if a[0] == b[0] else rng.randint(1, 5)
        for a, b in itertools.permutations(names, 2)
        if rng.random() < (0.5 if a[0] == b[0] else 0.03)
    }
    links |= {(name, "Hub"): 200 for name in names} | {("Lone", "Wolf"): 1}

    members_by_archetype = {}
    result = collect_rows(team_archetypes(make_links(spark, links)))
    for entity, archetype, _, _ in result:
        members_by_archetype.setdefault(archetype, set()).add(entity)
    assert sorted(
        sorted(members - {"Hub"}) for members in members_by_archetype.values()
    ) == [
        *map(sorted, communities),
        ["Lone", "Wolf"],
    ]
    for entity, archetype, size, internal_share in result:
        assert archetype in members_by_archetype[archetype] - {"Hub"}
        assert size == len(members_by_archetype[archetype])
        assert (internal_share < 0.3) == (entity == "Hub")


def test_merging_sample_archetypes_gives_negligible_modularity_gain(spark, medium_data):
    links = teammate_links(dataset.facts(spark, medium_data))
    archetype_by_entity = dict(
        collect_rows(team_archetypes(links), "entity", "archetype")
    )
    undirected_weights = Counter()
    archetype_pair_weights = Counter()
    volume = Counter()
    for a, b, weight in collect_rows(links):
        undirected_weights.update({(a, b): weight, (b, a): weight})
    for (a, b), weight in undirected_weights.items():
        archetype_pair_weights[
            archetype_by_entity[a], archetype_by_entity[b]
        ] += math.log1p(weight)
        volume[archetype_by_entity[a]] += math.log1p(weight)

    def modularity_term(a, b):
        return (
            archetype_pair_weights[a, b] - volume[a] * volume[b] / volume.total()
        ) / volume.total()

    assert sum(modularity_term(a, a) for a in volume) > 0.315
    assert (
        max(2 * modularity_term(a, b) for a, b in itertools.combinations(volume, 2))
        < 0.003
    )


def greedy_team(weights, leader, size):
    out_weights = Counter()
    for (entity, _), weight in weights.items():
        out_weights[entity] += weight
    member_scores = {leader: None}
    while len(member_scores) < size:
        candidate_scores = Counter()
        for (entity, teammate), weight in weights.items():
            if entity in member_scores and teammate not in member_scores:
                candidate_scores[teammate] += (
                    weight / out_weights[entity] / len(member_scores)
                )
        if not candidate_scores:
            break
        _, best_candidate = min(
            (-round(score, 9), name) for name, score in candidate_scores.items()
        )
        member_scores[best_candidate] = candidate_scores[best_candidate]
    return [
        (leader, slot, *entry) for slot, entry in enumerate(member_scores.items(), 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 40_000])
def test_build_teams_replicates_only_required_links(
    spark, monkeypatch, broadcast_bytes
):
    rng = random.Random(3)
    hubs = [f"R{index}" for index in range(8)]
    weights = {(name, f"Rare{index}"): 1 for name in hubs for index in range(200)}
    weights |= {
        edge: rng.choice([1, 300, 400]) for edge in itertools.permutations(hubs, 2)
    }
    weights["Loner", "Rare0"] = 1
    graph = Graph(make_links(spark, weights))
    lookup_row_counts = []
    salted_join = joins.salted_join

    def salted_join_spy(rows, lookup, *args, **kwargs):
        lookup_row_counts.append(lookup.count())
        return salted_join(rows, lookup, *args, **kwargs)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    expected = [
        row for leader in (*hubs, "Loner") for row in greedy_team(weights, leader, 3)
    ]
    assert_rows(build_teams(graph, size=3), expected)
    assert max(lookup_row_counts, default=0) < len(weights) / 10
