"""Score documents for toxicity with a sparse linear model of hashed word n-grams and skip-grams.

Features are unigrams and word pairs with up to two words between them. They record presence rather
than frequency, so a long text does not dilute an insult.

Shards of the examples are trained in parallel with FTRL-proximal, and their optimizer states are
averaged every few passes (McDonald et al., "Distributed Training Strategies", 2010). L1
regularization leaves few nonzero weights, which are broadcast to score the corpus without a shuffle.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.ftrl import Ftrl, sigmoid
from ladderlens.llm.tasks import apply_arrow_udf, slice_text_batches, with_struct_fields
from ladderlens.llm.words import PLAIN_WORD, Words, mix_bits, sanitize_text
from ladderlens.operators.joins import Lookup
from ladderlens.sources.scratch import IterationMaterializer

MAX_DISTANCE = 3

# The top two bits of a feature hash store the distance between its words (0 for a unigram).
_DISTANCE_SHIFT = 62
# Pairs far outnumber unigrams. With a smaller value they need more evidence for a nonzero weight.
_PAIR_FEATURE_VALUE = 0.25
_PASSES_PER_AVERAGE = 2
_MIN_TOXIC_TEXTS = 2
_SLICE_BYTES = 1 << 20
_SHARD_BYTES = 32 << 20


class ToxicityModel(NamedTuple):
    """Sparse logistic model: ``features`` with nonzero ``weights``, and the intercept ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    max_features: int = 1 << 18,
    shard_examples: int = 4096,
    passes: int = 6,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by a hash of the id. Candidate features are the top
    ``max_features`` by document frequency among toxic examples, and must occur in at least two.

    Null labels and ids are dropped. Examples are deduplicated by text and count as toxic if any
    duplicate is labeled toxic. With no examples, the model scores every text 0.5.
    """
    materializer = IterationMaterializer()
    n_bytes = F.zeroifnull(F.sum(F.octet_length("text")))
    examples = _build_training_examples(docs, labels, max_examples)
    examples, metrics = materializer.store_measured(
        examples, n=F.count("*"), n_bytes=n_bytes
    )
    features = _select_features(examples.filter("label"), max_features)
    feature_values = np.append(
        np.where(features >> _DISTANCE_SHIFT == 0, 1.0, _PAIR_FEATURE_VALUE), 1.0
    )
    n_shards = math.ceil(
        max(metrics["n"] / shard_examples, metrics["n_bytes"] / _SHARD_BYTES, 1)
    )
    shards = materializer.store(
        _encode_examples(examples, features, n_shards)
    ).repartitionById(n_shards, "shard")

    z, n = np.zeros((2, len(feature_values)))
    for epochs in itertools.batched(range(1, passes + 1), _PASSES_PER_AVERAGE):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (z, n, feature_values)
        )
        updates = _compute_state_updates(shards, ftrl, broadcast_state, epochs).groupBy(
            "coordinate"
        )
        update_sums = updates.agg(
            F.sum("z").alias("z"), F.sum("n").alias("n")
        ).toArrow()
        broadcast_state.destroy()
        updated_indices = update_sums["coordinate"].to_numpy()
        z[updated_indices] += update_sums["z"].to_numpy() / n_shards
        n[updated_indices] += update_sums["n"].to_numpy() / n_shards
    weights = ftrl.weights(z, n, passes) * feature_values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= threshold``.

    The score depends only on the text. Null and empty texts are scored from the bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(batch: pa.RecordBatch) -> dict:
        features, weights, bias = broadcast_model.value
        text_indices, feature_indices = _find_known_features(batch["text"], features)
        return {
            "score": sigmoid(
                bias
                + np.bincount(text_indices, weights[feature_indices], batch.num_rows)
            )
        }

    schema = pa.schema({"score": pa.float64()})
    text = sanitize_text().alias("text")
    docs = with_struct_fields(
        docs, apply_arrow_udf(score_batch, schema, text, slice_bytes=_SLICE_BYTES)
    )
    return docs.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    words = Words(texts, PLAIN_WORD, fold=True)
    hashes = words.hashes()
    first_word_hashes = mix_bits(hashes)
    text_indices, features = [], []
    for distance in range(MAX_DISTANCE + 1):
        starts, window_text_indices = words.windows(distance + 1)
        pair_hashes = first_word_hashes[starts] ^ hashes[starts + distance]
        features.append(
            pair_hashes >> 64 - _DISTANCE_SHIFT | distance << _DISTANCE_SHIFT
        )
        text_indices.append(window_text_indices)
    return np.concatenate(text_indices), np.concatenate(features).astype(np.int64)


def _find_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, ``vocabulary`` index) pairs of known features, sorted by text."""
    text_indices, features = _extract_features(texts)
    feature_indices = (
        pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    return _distinct_pairs(
        text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]
    )


def _distinct_pairs(
    text_indices: np.ndarray, feature_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | feature_indices)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    doc_labels = labels.select(
        doc_id, F.col("toxic").cast("boolean").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = Lookup(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts = docs.select(doc_id, sanitize_text().alias("text"))
    labeled_texts = sampled_labels.join_to(texts, ["doc_id"], spread_by="text")
    return labeled_texts.groupBy("text").agg(F.max("label").alias("label"))


def _select_features(toxic_examples: DataFrame, max_features: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            text_indices, features = _extract_features(batch["text"])
            distinct_features, feature_indices = np.unique(
                features, return_inverse=True
            )
            counts = np.bincount(_distinct_pairs(text_indices, feature_indices)[1])
            yield pa.record_batch({"feature": distinct_features, "n": counts})

    counts = toxic_examples.select("text").mapInArrow(
        count_doc_frequencies, "feature long, n long"
    )
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"))
    frequent_features = counts.filter(F.col("n") >= _MIN_TOXIC_TEXTS).orderBy(
        F.desc("n"), "feature"
    )
    return frequent_features.limit(max_features).toArrow()["feature"].to_numpy()


def _encode_examples(
    examples: DataFrame, features: np.ndarray, n_shards: int
) -> DataFrame:
    """Shard the examples and replace each text with its compressed feature indices, ``present``.

    Index ``len(features)`` is the bias term.
    """
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        text_indices, feature_indices = _find_known_features(
            batch["text"], broadcast_features.value
        )
        sparse_rows = np.split(
            feature_indices, np.searchsorted(text_indices, np.arange(1, batch.num_rows))
        )
        return {
            "present": [
                _compress_indices(np.append(row, len(broadcast_features.value)))
                for row in sparse_rows
            ]
        }

    schema = pa.schema({"present": pa.binary()})
    encoded = apply_arrow_udf(encode_batch, schema, "text", slice_bytes=_SLICE_BYTES)
    shard = F.pmod("key", F.lit(n_shards)).cast("int")
    sharded_examples = examples.withColumn("key", F.xxhash64("text")).withColumn(
        "shard", shard
    )
    return with_struct_fields(sharded_examples, encoded).drop("text")


def _compress_indices(sorted_indices: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress indices. The small deltas take about a byte each."""
    deltas = np.diff(sorted_indices, prepend=0).astype("<u4")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())


def _decompress_indices(stored: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(stored), np.uint8).reshape(4, -1)
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.int64)


def _compute_state_updates(
    shards: DataFrame, ftrl: Ftrl, broadcast_state: Broadcast, epochs: tuple[int, ...]
) -> DataFrame:
    """Train on each shard for the given epochs and return its optimizer state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        old_z, old_n, feature_values = broadcast_state.value
        z, n, shard = old_z.copy(), old_n.copy(), shard.sort_by("key")
        feature_indices = map(_decompress_indices, shard["present"].to_pylist())
        examples = list(zip(feature_indices, shard["label"].to_pylist()))
        for epoch in epochs:
            ftrl.learn(z, n, feature_values, examples, epoch)
        updated_indices = np.flatnonzero(z != old_z)
        z, n = (
            (new - old)[updated_indices].astype(np.float32)
            for new, old in ((z, old_z), (n, old_n))
        )
        return pa.table({"coordinate": updated_indices, "z": z, "n": n})

    return shards.groupBy("shard").applyInArrow(
        train_shard, "coordinate long, z float, n float"
    )
