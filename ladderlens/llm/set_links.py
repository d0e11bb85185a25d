"""Exact Jaccard verification of sets that share a bucket, for buckets of any size.

*Members* are (``bucket``, ``node``) rows with the ``size`` of the node's set and its current
``component``. *Sets* hold each node's ``shingles`` as 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlens.llm.tasks import slice_batch
from ladderlens.llm.words import to_bytes_and_offsets
from ladderlens.operators.joins import Lookup, size_aware_join, with_group_total

TILE_SHINGLES = 1 << 17

# Fixed weight per node on top of its shingle count. This also bounds the number of nodes per tile.
_NODE_WEIGHT = 2048


def verify_candidate_links(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each member flagged ``probes`` with its whole bucket and link matching components.

    Returns edges ``low < high``, only as many as are needed to connect the similar sets.
    Nodes with the same minimum ``anchor`` tend to share many buckets, so they are co-located in
    tiles. A set is then shuffled once per tile it is compared with, not once per pair or bucket.
    """

    def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _spanning_links(tile_pair, threshold)

    tile_pairs = (
        Lookup(_assign_tile_pairs(_assign_tiles(members)))
        .join_to(sets, ["node"])
        .groupBy("meeting")
    )
    return tile_pairs.applyInArrow(verify_tile_pair, "low long, high long")


def filter_cross_component_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members that share enough shingles with other components to reach the threshold.

    Each shingle is counted once, so this takes linear time even if all sets share a passage.
    """
    nodes = Lookup(members.select("node", "size", "component").distinct())
    shingles = nodes.join_to(sets, ["node"]).drop("size")
    shingles = shingles.mapInArrow(
        _explode_shingles, "node long, component long, shingle long"
    )
    spans_components = (F.min("component") < F.max("component")).alias("is_foreign")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(spans_components)
        .filter("is_foreign")
        .select("shingle")
    )
    shared_counts = (
        Lookup(shared_shingles)
        .join_to(shingles, ["shingle"], spread_by="node")
        .groupBy("node")
        .count()
    )
    meets_threshold = (
        F.col("count") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    candidates = Lookup(
        nodes.rows.join(shared_counts, "node").filter(meets_threshold).select("node")
    )
    return candidates.join_to(members, ["node"], spread_by="bucket")


def _assign_tiles(members: DataFrame) -> Lookup:
    """Assign each node a ``tile`` and ``bit``, and collect its ``buckets`` and ``probed`` buckets."""
    nodes = members.groupBy("node", "component").agg(
        F.min("anchor").alias("anchor"),
        F.max("probes").alias("probes"),
        (F.max("size") + _NODE_WEIGHT).alias("weight"),
        F.collect_list("bucket").alias("buckets"),
        F.collect_list(F.when(F.col("probes"), F.col("bucket"))).alias("probed"),
    )
    # Total the probes separately, so they fill the fewest tiles and other nodes are shuffled less.
    nodes = with_group_total(
        nodes, ["anchor", "probes"], "weight", "total", spread_by="node"
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / TILE_SHINGLES))
    nodes = nodes.withColumn("tile", F.xxhash64("anchor", salt))
    # Above 64 nodes per tile, bits collide. This only sends those nodes to each other's tile pairs.
    bit_index = F.row_number().over(Window.partitionBy("tile").orderBy("node")) % 64
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index).alias("bit")
    tiled_nodes = nodes.select("node", "component", "tile", bit, "buckets", "probed")
    return Lookup(tiled_nodes, nested_bytes=48 * F.size("buckets"))


def _assign_tile_pairs(tiled_nodes: Lookup) -> DataFrame:
    """Assign nodes to tile pairs (``meeting``) and flag the probe nodes in each (``probes``).

    Buckets pair tiles rather than nodes. A bitmap records which of a tile's nodes take part.
    """

    def build_bitmaps(buckets_column: str, side: str) -> DataFrame:
        rows = tiled_nodes.rows.select(
            F.explode(buckets_column).alias("bucket"), "tile", "bit"
        )
        bitmaps = rows.groupBy("bucket", "tile").agg(F.bit_or("bit"))
        return bitmaps.toDF("bucket", f"{side}_tile", f"{side}_bits")

    def build_side(side: str, probe_bits: Column) -> Column:
        tile = F.col(f"{side}_tile").alias("tile")
        bits = F.col(f"{side}_bits").alias("bits")
        return F.struct(tile, bits, probe_bits.alias("probing"))

    def has_bit(bitmap_column: str) -> Column:
        return F.col(bitmap_column).bitwiseAND(F.col("bit")) != 0

    targets = build_bitmaps("buckets", "target")
    probes = build_bitmaps("probed", "probe")
    pairs = size_aware_join(
        targets,
        probes,
        ["bucket"],
        n_bytes=tiled_nodes.n_bytes,
        spread_by="target_tile",
    )
    tile_columns = "probe_tile", "target_tile"
    pair_id = F.xxhash64(F.least(*tile_columns), F.greatest(*tile_columns)).alias(
        "meeting"
    )
    sides = F.array(
        build_side("probe", F.col("probe_bits")),
        build_side("target", F.lit(0).cast("long")),
    )
    return (
        pairs.select(pair_id, F.inline(sides))
        .groupBy("meeting", "tile")
        .agg(F.bit_or("bits").alias("bits"), F.bit_or("probing").alias("probing"))
        .join(tiled_nodes.rows, "tile")
        .filter(has_bit("bits"))
        .select("meeting", "node", "component", has_bit("probing").alias("probes"))
    )


def _spanning_links(tile_pair: pa.Table, threshold: Fraction) -> pa.Table:
    shingles, offsets = _decode_shingle_hashes(tile_pair["shingles"].combine_chunks())
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(unique_shingles), bool)
    components = tile_pair["component"].to_numpy()
    labels = components.copy()
    for probe in np.flatnonzero(tile_pair["probes"]):
        if (labels == labels[probe]).all():
            break
        probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingle_ids] = True
        intersection = np.add.reduceat(
            in_probe[shingle_ids], offsets[:-1], dtype=np.int64
        )
        in_probe[probe_shingle_ids] = False
        union = sizes + sizes[probe] - intersection
        matched_labels = labels[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    is_relabelled = labels != components
    return pa.table({"low": labels[is_relabelled], "high": components[is_relabelled]})


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, pc.binary_length(batch["shingles"]).to_numpy()):
            shingles, offsets = _decode_shingle_hashes(chunk["shingles"])
            key_columns = {
                key: np.repeat(chunk[key], np.diff(offsets))
                for key in ("node", "component")
            }
            yield pa.record_batch(key_columns | {"shingle": shingles})


def _decode_shingle_hashes(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = to_bytes_and_offsets(sets)
    return np.frombuffer(raw, np.int64), offsets // 8
