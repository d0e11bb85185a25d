"""Near-duplicate detection using min-max hashing, verified against the full shingle sets.

1. Documents with identical shingle sets collapse into one *node*, so they add no further work.
2. Each node is assigned to LSH buckets by the bands of its signature.
3. The first node in each bucket is compared with the other members. This takes linear time and
   connects nearly all near-duplicates, regardless of group size.
4. Some buckets still span several components. A node can link to another component only if nearly
   all of its shingles occur in other components, which prunes texts that merely share a passage.
   Remaining nodes outside the bucket's largest component are compared with the rest of the bucket.

No pair that shares a bucket is lost, and bucket sizes are not capped. Comparisons run in
size-bounded tiles, which emit only links that connect two components.
"""

import functools
import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.graph.components import connected_components
from ladderlens.llm.minmax_hash import MinMaxHasher, shingle_sets
from ladderlens.llm.set_links import (
    verify_candidate_links,
    filter_cross_component_candidates,
)
from ladderlens.llm.tasks import apply_arrow_udf, pack_rows, with_struct_fields
from ladderlens.llm.words import sanitize_text
from ladderlens.operators.joins import Lookup
from ladderlens.sources.scratch import materialize, materialize_with_cleanup

_SIGNATURE_SCHEMA = pa.schema(
    {"size": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)
_SHINGLE_SET_SCHEMA = pa.schema({"shingles": pa.binary()})


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-6
) -> DataFrame:
    """Group documents into connected components, linked by Jaccard similarity >= ``threshold``.

    For each row, returns ``doc_id``, ``n_shingles`` (distinct shingle count), ``component_id`` (the
    minimum id in its group) and ``kept`` (whether the row has that id). Shingles ignore ASCII case
    and are compared by 64-bit hashes. Links have no false positives. A link at the threshold is
    missed with probability ``miss``, and more similar pairs are missed far less often.

    A text with fewer than ``shingle_words`` words is one shingle. Rows with no words or a null id
    are never linked and are kept. Rows sharing an id are each evaluated on their own text, and
    duplicate rows get the same result. Other columns are ignored.
    """
    is_kept = F.col("component_id").eqNullSafe(F.col("doc_id"))
    return materialize_with_cleanup(
        lambda: _assign_duplicate_groups(docs, shingle_words, threshold, miss)
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        is_kept.alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, unchanged, per group found by :func:`find_near_duplicates` with ``options``.

    The row with the minimum id is kept. Ties are broken arbitrarily.
    """
    join_keys = ["doc_id", "variant"]
    assignments = materialize_with_cleanup(
        lambda: _assign_duplicate_groups(docs, **options)
    )
    assignments = assignments.filter("component IS NOT NULL").groupBy(*join_keys)
    assignments = assignments.agg(
        F.max("is_first").alias("is_first"), F.count("*").alias("n")
    )
    duplicates = Lookup(assignments.filter("NOT is_first OR n > 1").drop("n"))
    packed_df = pack_rows(
        docs, doc_id=F.col("doc_id").cast("long"), variant=F.xxhash64(sanitize_text())
    )
    deduplicated_df = duplicates.join_to(packed_df, join_keys, "left_anti").select(
        "row"
    )
    repeated_first_df = duplicates.rows.filter("is_first")
    if not repeated_first_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            packed_df.join(repeated_first_df, join_keys, "left_semi")
            .dropDuplicates(join_keys)
            .select("row")
        )
    return deduplicated_df.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """Assign each row its ``component``, ``component_id`` and per-component ``is_first`` flag."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    signature_fn = functools.partial(
        _compute_signatures, MinMaxHasher(threshold, miss), shingle_words
    )
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("variant", F.xxhash64("text"))
    signatures_df = with_struct_fields(
        texts_df, apply_arrow_udf(signature_fn, _SIGNATURE_SCHEMA, "text")
    ).drop("text")
    signatures_df = materialize(
        signatures_df.withColumn("row", F.monotonically_increasing_id())
    )

    assigned_df = _with_nodes(signatures_df)
    nodes_df = assigned_df.filter(F.col("row") == F.col("node"))
    members_df = _shared_buckets(nodes_df)
    candidates_df = nodes_df.join(members_df.select("node").distinct(), "node")
    shingles_df = _compute_shingle_sets(
        texts_df, candidates_df.select("doc_id", "variant", "node"), shingle_words
    )
    components = _find_components(
        members_df, shingles_df, Fraction(str(threshold)).limit_denominator(10**6)
    )

    assigned_df = _with_component(
        assigned_df.drop("digest", "buckets"), components, spread_by="row"
    )
    min_key = F.min(F.struct("doc_id", "variant")).alias("least")
    groups = assigned_df.groupBy("component").agg(
        min_key, F.count("component").alias("n")
    )
    groups = groups.filter("n > 1").select("component", "least.*")
    groups = Lookup(groups.toDF("component", "least_id", "least_variant"))
    is_first = (F.col("doc_id") == F.col("least_id")) & (
        F.col("variant") == F.col("least_variant")
    )
    return groups.join_to(
        assigned_df, ["component"], "left", spread_by="row"
    ).withColumns(
        {
            "component_id": F.coalesce("least_id", "doc_id"),
            "is_first": F.nvl(is_first, F.lit(True)),
        }
    )


def _compute_signatures(
    hasher: MinMaxHasher, width: int, batch: pa.RecordBatch
) -> dict:
    shingles, offsets = shingle_sets(batch["text"], width)
    buckets = hasher.buckets(hasher.signatures(shingles, offsets))
    return {
        "size": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[a:b])
            for a, b in itertools.pairwise(offsets)
        ],
        "buckets": pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets.shape[1]),
    }


def _with_nodes(signatures_df: DataFrame) -> DataFrame:
    """Assign each linkable row a ``node``: the first row with the same shingle set."""
    can_link = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    duplicate_digests = _shared(
        signatures_df.filter(can_link), "digest", "row", "first"
    )
    joined_df = duplicate_digests.join_to(
        signatures_df, ["digest"], "left", spread_by="row"
    )
    return joined_df.withColumn("node", F.when(can_link, F.coalesce("first", "row")))


def _shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's minimum node as ``anchor``."""
    members_df = nodes_df.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_anchors = _shared(members_df, "bucket", "node", "anchor")
    return materialize(bucket_anchors.join_to(members_df, ["bucket"], spread_by="node"))


def _shared(df: DataFrame, key_col: str, member_col: str, output_col: str) -> Lookup:
    """Build a lookup from each key with multiple members to its minimum member."""
    groups_df = df.groupBy(key_col).agg(
        F.min(member_col).alias(output_col), F.count("*").alias("n")
    )
    return Lookup(groups_df.filter("n > 1").drop("n"))


def _compute_shingle_sets(
    texts_df: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Compute each candidate node's ``shingles`` as sorted hashes serialized to bytes."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(batch["text"], width)
        return {
            "shingles": [
                shingles[a:b].tobytes() for a, b in itertools.pairwise(offsets)
            ]
        }

    node_texts_df = Lookup(candidates_df).join_to(texts_df, ["doc_id", "variant"])
    node_texts_df = node_texts_df.select("node", "text").distinct()
    return materialize(
        with_struct_fields(
            node_texts_df, apply_arrow_udf(shingle_batch, _SHINGLE_SET_SCHEMA, "text")
        ).drop("text")
    )


def _find_components(
    members_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> Lookup:
    """Find the connected ``component`` of every ``node`` that has a link."""
    initial_cols = {
        "component": F.col("node"),
        "probes": F.col("node") == F.col("anchor"),
    }
    links_df = verify_candidate_links(
        members_df.withColumns(initial_cols), shingles_df, threshold
    )
    components = Lookup(connected_components(links_df))

    non_anchors_df = members_df.filter(F.col("node") != F.col("anchor"))
    unresolved_df = _multi_component_buckets(
        _with_component(non_anchors_df, components, spread_by="bucket")
    )
    if unresolved_df is not None:
        unresolved_df = _multi_component_buckets(
            filter_cross_component_candidates(unresolved_df, shingles_df, threshold)
        )
    if unresolved_df is None:
        return components
    unresolved_df = unresolved_df.withColumn(
        "probes", F.col("component") != F.col("anchor")
    )
    known_links_df = components.rows.select("component", "node").filter(
        "component < node"
    )
    return Lookup(
        connected_components(
            verify_candidate_links(unresolved_df, shingles_df, threshold).union(
                known_links_df
            )
        )
    )


def _with_component(df: DataFrame, components: Lookup, *, spread_by: str) -> DataFrame:
    joined_df = components.join_to(df, ["node"], "left", spread_by=spread_by)
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _multi_component_buckets(members_df: DataFrame) -> DataFrame | None:
    """Return the members of buckets that span multiple components, or None if there are none.

    ``anchor`` is set to each bucket's largest component.
    """
    bucket_anchors = Lookup(
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .select("bucket", F.col("largest.component").alias("anchor"))
    )
    if not bucket_anchors.n_rows:
        return None
    return materialize(
        bucket_anchors.join_to(members_df.drop("anchor"), ["bucket"], spread_by="node")
    )
