"""Exact nearest neighbour search by cosine similarity of the entities' move vectors.

Nearly all entities share the most popular move, so a self-join on moves would be close to a cross
join. Instead:

1. Duplicate vectors are capped at the number that can appear in a neighbour list.
2. The vectors are sorted by their highest-weighted moves and split into *blocks*. An entity's n-th
   best match in nearby blocks gives a lower bound on the similarity of its true neighbours.
3. Blocks are grouped into a tree whose nodes store the maximum weight per move. Each entity's
   search prunes the nodes that cannot contain a vector meeting its bound.
4. The entity is compared with the remaining *tiles*: the vectors in a block with the same top move.

No pair of entities is compared twice, and each task emits only the top matches per entity.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ladderlens.functions.usage import COMPARISON_DECIMALS, round_for_comparison
from ladderlens.models import tiles
from ladderlens.models.movesets import unit_vectors
from ladderlens.operators.joins import salted_join
from ladderlens.operators.moves import move_weights
from ladderlens.operators.ranking import ranking_order, with_row_number, top_n_per_group
from ladderlens.sources.scratch import materialize, materialize_with_metrics

TILE_SIZE = 64
BRANCHES = 32
SEEKERS_AT_ONCE = 4096

_SORTED_BY_MOVES = 4
# Tolerance that loosens every bound by far more than any rounding error.
_MARGIN = 1e-6


def similar_movesets(
    facts: DataFrame, n: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each entity's ``n`` nearest neighbours among entities that share a move with it."""
    vector_hash = F.unhex(F.sha2(F.to_json(F.struct("moves", "weights")), 256))
    vectors = materialize(
        unit_vectors(move_weights(facts)).withColumn("shape", vector_hash)
    )
    capped = top_n_per_group(vectors, ["shape"], ["entity"], n + 1).withColumnRenamed(
        "rank", "twin"
    )
    indexed, metrics = materialize_with_metrics(
        _assign_blocks(capped, tile_size, n), last=F.max("block")
    )

    local_queries = indexed.withColumn("block", F.explode("homes"))
    local_matches = materialize(
        _top_n_neighbours(_best_matches(local_queries, indexed, ["block"], n), n)
    )
    probes = _candidate_tiles(
        indexed, _prefix_filter_entries(indexed, local_matches, n), metrics["last"] or 0
    )
    neighbours = _top_n_neighbours(
        local_matches.drop("rank").union(
            _search_tiles(materialize(probes), indexed, n)
        ),
        n,
    )

    # Ties are broken by name, so a dropped duplicate has the neighbours of the last one retained.
    last_retained = indexed.filter(F.col("twin") > n).select(
        "shape", F.col("entity").alias("last")
    )
    representatives = salted_join(
        vectors, last_retained, ["shape"], "left", spread_by="entity"
    )
    representatives = representatives.select(
        "entity", F.least("entity", "last").alias("model")
    )
    neighbours = neighbours.withColumnRenamed("entity", "model")
    all_neighbours = salted_join(
        representatives, neighbours, ["model"], spread_by="entity"
    )
    return all_neighbours.select("entity", "rank", "neighbour", "similarity")


def _assign_blocks(vectors: DataFrame, size: int, n: int) -> DataFrame:
    """Add ``lead`` (the top move), ``block`` and ``homes`` (the blocks within ``n`` rows)."""
    moves_by_weight = F.sort_array(F.arrays_zip("weights", "moves"), asc=False)["moves"]
    keyed = vectors.withColumn("leads", F.slice(moves_by_weight, 1, _SORTED_BY_MOVES))
    numbered = with_row_number(
        keyed, [], ["leads", F.array_max("weights"), "entity"], "number"
    )
    first, block, last = (
        F.floor((F.col("number") - 1 + offset) / size) for offset in (-n, 0, n)
    )
    block_cols = {
        "lead": F.get("leads", 0),
        "block": block,
        "homes": F.sequence(first, last),
    }
    return numbered.withColumns(block_cols).drop("leads", "number")


def _prefix_filter_entries(indexed: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """Return each entity's prefix: enough top entries that any neighbour must share one move.

    Unit vectors with similarity s have a squared distance of 2 - 2s, which bounds the sum of a
    neighbour's squared weight deficits on these moves. ``to_cover`` is the sum of the prefix's
    squared weights minus that bound.
    """
    bounds = matches.filter(F.col("rank") == n).select(
        "entity", F.col("similarity").alias("reach")
    )
    threshold = F.zeroifnull("reach") - _MARGIN
    squared_weight = F.col("weight") ** 2
    entity_window = Window.partitionBy("entity")
    suffix_norm = F.sqrt(
        F.sum(squared_weight).over(entity_window.orderBy("weight", "move"))
    )
    return (
        _entries(indexed.join(bounds, "entity", "left"), "entity", "reach")
        .withColumn("rest", suffix_norm)
        # Cutting off at the full threshold would suffice, but a longer prefix gives tighter bounds.
        .filter(F.col("rest") >= threshold / 4)
        .withColumn(
            "to_cover", F.sum(squared_weight).over(entity_window) - (2 - 2 * threshold)
        )
        .select("entity", "move", "weight", "to_cover")
    )


def _candidate_tiles(
    indexed: DataFrame, prefixes: DataFrame, last_block: int
) -> DataFrame:
    """For each entity, return (``block``, ``lead``) tiles that together hold all its neighbours."""
    entries = _entries(indexed, "block", "lead")
    weight = F.col("weight")
    coverage = F.sum(
        weight**2 - F.greatest(weight - F.col("greatest"), F.lit(0.0)) ** 2
    )

    def node_id(blocks_per_node: int) -> Column:
        return F.floor(F.col("block") / blocks_per_node)

    def descend(
        frontier: DataFrame, blocks_per_node: int, **child_keys: Column
    ) -> DataFrame:
        """Expand each ``node`` into its children, pruning those that cannot meet the bound."""
        keys = (
            column.alias(name)
            for name, column in {"node": node_id(blocks_per_node), **child_keys}.items()
        )
        max_weights = entries.groupBy(*keys, "move").agg(
            F.max("weight").alias("greatest")
        )
        return (
            salted_join(frontier, max_weights, ["node", "move"], spread_by="entity")
            .groupBy("entity", *child_keys)
            .agg((coverage >= F.min("to_cover")).alias("is_promising"))
            .filter("is_promising")
            .drop("is_promising")
        )

    blocks_per_node = BRANCHES
    while blocks_per_node <= last_block:
        blocks_per_node *= BRANCHES
    frontier = prefixes.withColumn("node", F.lit(0))
    while blocks_per_node > BRANCHES:
        children = descend(
            frontier, blocks_per_node, child=node_id(blocks_per_node // BRANCHES)
        )
        frontier = children.withColumnRenamed("child", "node").join(prefixes, "entity")
        blocks_per_node //= BRANCHES
    return descend(frontier, blocks_per_node, block=F.col("block"), lead=F.col("lead"))


def _search_tiles(probes: DataFrame, indexed: DataFrame, n: int) -> DataFrame:
    """Find each entity's top matches outside its ``homes``, in bounded query batches per tile."""
    tile = ["block", "lead"]
    batches = probes.groupBy(*tile).agg(
        F.ceil(F.count("*") / SEEKERS_AT_ONCE).alias("n_shifts")
    )
    queries = (
        salted_join(probes, batches, tile, spread_by="entity")
        .join(indexed.drop(*tile), "entity")
        .filter(~F.array_contains("homes", F.col("block")))
        .withColumn("shift", F.pmod(F.xxhash64("entity"), "n_shifts"))
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.col("n_shifts") - 1))
    candidates = indexed.join(batches, tile).withColumn("shift", batch_ids)
    return _best_matches(queries, candidates, [*tile, "shift"], n)


def _top_n_neighbours(matches: DataFrame, n: int) -> DataFrame:
    similarity_desc = ranking_order(round_for_comparison("similarity"), "neighbour")
    return top_n_per_group(matches, ["entity"], similarity_desc, n)


def _entries(vectors: DataFrame, *keep: str) -> DataFrame:
    return vectors.select(
        *keep, F.inline(F.arrays_zip("moves", "weights")).alias("move", "weight")
    )


def _best_matches(
    seekers: DataFrame, candidates: DataFrame, tile: list[str], n: int
) -> DataFrame:
    def group_by_tile(df: DataFrame) -> GroupedData:
        columns = [*tile, "entity", "moves", "weights"]
        return df.select(*(F.col(name).alias(name) for name in columns)).groupBy(*tile)

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return tiles.best_matches(left, right, n, COMPARISON_DECIMALS)

    cogrouped = group_by_tile(seekers).cogroup(group_by_tile(candidates))
    return cogrouped.applyInArrow(
        match_tile, "entity string, neighbour string, similarity double"
    )
