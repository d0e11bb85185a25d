"""Exact substring deduplication across documents, using super-k-mer partitioning.

A *window* is a word n-gram, and its *minimiser* is the smallest hash of the shorter n-grams in it.
Equal windows have equal minimisers, so bucketing by minimiser co-locates them.
Adjacent windows usually share a minimiser. They are shuffled as one string, a *super-k-mer*,
which costs 3x the text size, compared with 13x for individual 13-word windows.
Each bucket is then sorted to find exact duplicates. See Deorowicz et al., "KMC 2" (2015).

Three measures limit bucket skew when a row, passage or phrase is very frequent:

* Rows with the same id and text are processed once and share the result.
* Duplicates are resolved as early as possible, first within each input slice and then while their
  bucket streams in. Only the earliest document's copy is retained.
* Windows in a skewed bucket are redistributed by their own hashes instead.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladderlens.llm.tasks import (
    apply_arrow_udf,
    pack_rows,
    slice_text_batches,
    unpack_rows,
    with_struct_fields,
)
from ladderlens.llm.words import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    hash_values,
    mix_bits,
    sort_windows,
    sanitize_text,
    window_hashes,
)
from ladderlens.operators.joins import Lookup
from ladderlens.session import parallelism
from ladderlens.sources.scratch import materialize_with_metrics

_NO_ID = 2**63 - 1
_SLICE_BYTES = 4 << 20
_SAMPLE_BYTES_PER_BUCKET = 16 << 10
_CROWDED = 2
_SNIPPETS = 4000
_SNIPPET_CHARS = 1000
_DICTIONARY_BYTES = 110_000

# Source location of a run of words. ``variant`` distinguishes different texts with the same id.
# A run with ``n_bytes`` of 0 is a known duplicate and is shuffled without its text.
_RUN = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("n_words", "<i4"),
        ("n_bytes", "<i4"),
    ]
)
_PARCEL = pa.schema({"bucket": pa.int64(), "runs": pa.binary(), "texts": pa.binary()})
_REPEAT = pa.schema({name: pa.from_numpy_dtype(_RUN[name]) for name in _RUN.names[:-1]})
_REMAINDER = pa.schema(
    {"kept_text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its words."""

    width: int
    minimiser_width: int
    n_buckets: int
    crowded_bitmap: bytes = b""

    def buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ngram_hashes = window_hashes(hashes, self.minimiser_width)
        n_windows = max(len(hashes) - self.width + 1, 0)
        candidates = (
            ngram_hashes[i : i + n_windows]
            for i in range(self.width - self.minimiser_width + 1)
        )
        buckets = self._deal(functools.reduce(np.minimum, candidates)[starts])
        if self.crowded_bitmap:
            bitmap = np.frombuffer(self.crowded_bitmap, np.uint8)
            skewed_indices = np.flatnonzero((bitmap[buckets >> 3] >> (buckets & 7)) & 1)
            buckets[skewed_indices] = self._deal(
                window_hashes(hashes, self.width)[starts[skewed_indices]]
            )
        return buckets

    def _deal(self, keys: np.ndarray) -> np.ndarray:
        return (mix_bits(keys) % self.n_buckets).astype(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    width: int = 13,
    minimiser_width: int = 3,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove words covered by a ``width``-word window that occurs in a document with a smaller id.

    Words are compared without normalization, and always against the original input. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` as word index ranges ``start:end``, and
    ``kept_text``, which preserves the whitespace between the remaining words.
    ``bucket_bytes`` is the target amount of input text per bucket. It never changes the result.

    Texts with fewer than ``width`` words are unchanged. Rows with the same id are not deduplicated
    against each other, so repeats within a document are kept. A null id counts as the largest.
    """
    if width < 1 or minimiser_width < 1:
        raise ValueError("windows and minimisers need at least one word")
    key_columns = ["id", "variant"]
    texts = docs.select(sanitize_text().alias("text"))
    rows, distinct_texts = _assign_document_keys(docs)
    partitioner = _plan_partitioning(
        texts, width, min(minimiser_width, width), bucket_bytes
    )
    dictionary = _build_compression_dictionary(texts)

    def find_repeats(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_repeats(payloads, dictionary, width, 4 * bucket_bytes)

    # Sort so that a retried task emits the same payloads regardless of input row order.
    texts = distinct_texts.sortWithinPartitions(*key_columns)
    repeats = (
        texts.mapInArrow(
            functools.partial(_pack_super_kmers, partitioner, dictionary),
            from_arrow_schema(_PARCEL),
        )
        .groupBy("bucket")
        .applyInArrow(find_repeats, from_arrow_schema(_REPEAT))
    )
    spans = Lookup(_merge_spans(repeats), nested_bytes=32 * F.size("spans"))
    docs_with_spans = spans.join_to(rows, key_columns, "left")
    docs_with_spans = unpack_rows(
        docs_with_spans, removed_spans=F.coalesce("spans", F.array())
    )
    removal_result = apply_arrow_udf(
        _remove_spans, _REMAINDER, sanitize_text().alias("text"), "removed_spans"
    )
    return with_struct_fields(docs_with_spans, removal_result)


def _assign_document_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows keyed by ``id`` and ``variant``, and one ``text`` row per key.

    Every run stores its variant and hashes do not compress, so the variant is 0 for unique ids.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    duplicate_ids = Lookup(docs.groupBy(doc_id.alias("id")).count().where("count > 1"))
    rows = pack_rows(docs, id=doc_id, variant=F.lit(0).cast("long"))
    projection = "id", "variant", sanitize_text("row.text").alias("text")
    if not duplicate_ids.n_rows:
        return rows, rows.select(*projection)
    has_duplicate_id = F.col("count").isNotNull()
    variant = F.when(has_duplicate_id, F.xxhash64("row.text")).otherwise(0)
    rows = duplicate_ids.join_to(rows, ["id"], "left").withColumn("variant", variant)
    distinct_variants = rows.where(has_duplicate_id).select(*projection).distinct()
    return rows, rows.where(~has_duplicate_id).select(*projection).union(
        distinct_variants
    )


def _plan_partitioning(
    texts: DataFrame, width: int, minimiser_width: int, bucket_bytes: int
) -> _WindowPartitioner:
    """Choose the number of buckets and detect skewed ones by partitioning a sample."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes), 4 * parallelism(texts.sparkSession)
    )
    partitioner = _WindowPartitioner(width, minimiser_width, n_buckets)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            buckets = partitioner.buckets(words.hashes(), words.windows(width)[0])
            yield pa.record_batch(
                list(np.unique_counts(buckets)), names=["bucket", "load"]
            )

    sample = texts.sample(
        min(1.0, n_buckets * _SAMPLE_BYTES_PER_BUCKET / n_bytes), seed=0
    )
    partial_counts = sample.select("text").mapInArrow(
        count_windows, "bucket long, load long"
    )
    loads, metrics = materialize_with_metrics(
        partial_counts.groupBy("bucket").agg(F.sum("load").alias("load")),
        total=F.sum("load"),
    )
    skewed_buckets = loads.where(
        F.col("load") > _CROWDED * (metrics["total"] or 0) / n_buckets
    )
    is_skewed = np.zeros(n_buckets, bool)
    is_skewed[skewed_buckets.toArrow()["bucket"].to_numpy()] = True
    return replace(
        partitioner, crowded_bitmap=np.packbits(is_skewed, bitorder="little").tobytes()
    )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary so single-super-k-mer payloads, common with many buckets, compress."""
    snippets = (
        texts.select(F.left("text", F.lit(_SNIPPET_CHARS))).limit(_SNIPPETS).collect()
    )
    try:
        samples = [snippet.encode() for (snippet,) in snippets]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


class _Windows:
    """Sliding windows over runs of words. ``repeated`` flags those also found under a smaller id."""

    def __init__(self, runs: np.ndarray, texts: pa.Array, width: int):
        self._runs = runs
        self._width = width
        self._words = Words(texts)
        self.codes, self.vocabulary = self._words.coded()
        self.starts, self._owners = self._words.windows(width)
        order, group_sizes = sort_windows(self.codes, self.starts, width)
        ids = runs["id"][self._owners[order]]
        self.repeated = np.empty(len(order), bool)
        self.repeated[order] = ids > np.minimum.reduceat(
            ids, lengths_to_offsets(group_sizes)[:-1]
        ).repeat(group_sizes)

    def join(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Merge adjacent windows with equal bucket and repeat flag. Return (buckets, runs, texts)."""
        is_run_start = np.zeros(len(buckets), bool)
        is_run_start[:1] = True
        for key in (buckets, self._owners, self.repeated):
            is_run_start[1:] |= key[1:] != key[:-1]
        run_starts = np.flatnonzero(is_run_start)
        n_words = np.diff(run_starts, append=len(buckets)) + self._width - 1
        bucket_order = np.argsort(buckets[run_starts], kind="stable")
        run_starts = run_starts[bucket_order]
        n_words = n_words[bucket_order]

        words = self._words
        source_indices = self._owners[run_starts]
        first_words = self.starts[run_starts]
        byte_starts = words.starts[first_words]
        byte_ends = np.where(
            self.repeated[run_starts],
            byte_starts,
            words.ends[first_words + n_words - 1],
        )
        runs = self._runs[source_indices]
        runs["start"] += first_words - words.bounds[source_indices]
        runs["n_words"], runs["n_bytes"] = n_words, byte_ends - byte_starts
        texts = [
            words.raw[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        return buckets[run_starts], runs, texts


def _pack_super_kmers(
    routing: _WindowPartitioner, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each slice of documents as one compressed payload of super-k-mers per bucket."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress_text = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_dict_id=False
    ).compress
    compress = zstandard.ZstdCompressor().compress
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        doc_runs = np.zeros(batch.num_rows, _RUN)
        doc_runs["id"], doc_runs["variant"] = batch["id"], batch["variant"]
        windows = _Windows(doc_runs, batch["text"], routing.width)
        hashes = hash_values(windows.vocabulary)[windows.codes]
        buckets = routing.buckets(hashes, windows.starts)
        # Known duplicates need no more comparisons. Put them in one bucket to form longer runs.
        buckets[windows.repeated] = buckets[windows.repeated].sum() % routing.n_buckets
        buckets, runs, texts = windows.join(buckets)
        unique_buckets, run_counts = np.unique_counts(buckets)
        bucket_slices = list(
            itertools.starmap(slice, itertools.pairwise(lengths_to_offsets(run_counts)))
        )
        payloads = {
            "bucket": unique_buckets,
            "runs": [
                compress(_to_byte_planes(runs[bucket_slice]))
                for bucket_slice in bucket_slices
            ],
            "texts": [
                compress_text(b"".join(texts[bucket_slice]))
                for bucket_slice in bucket_slices
            ],
        }
        yield pa.record_batch(payloads, _PARCEL)


def _find_bucket_repeats(
    payloads: Iterator[pa.RecordBatch],
    dictionary: bytes,
    width: int,
    max_buffer_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate runs in one bucket, flushing them whenever the buffer exceeds its limit."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    decompress_text = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress
    decompress = zstandard.ZstdDecompressor().decompress
    runs, texts, buffer_bytes = [], [], 0
    for batch in payloads:
        for planes, text in zip(batch["runs"].to_pylist(), batch["texts"].to_pylist()):
            runs.append(_from_byte_planes(decompress(planes)))
            texts.append(decompress_text(text))
            buffer_bytes += len(runs[-1]) + len(texts[-1])
            if buffer_bytes > max_buffer_bytes:
                repeats, pending_runs, pending_texts = _split_repeated_runs(
                    b"".join(runs), b"".join(texts), width
                )
                runs = [pending_runs]
                texts = [pending_texts]
                buffer_bytes = len(pending_runs) + len(pending_texts)
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer_bytes)
                yield repeats
    yield _split_repeated_runs(b"".join(runs), b"".join(texts), width)[0]


def _split_repeated_runs(
    run_bytes: bytes, text: bytes, width: int
) -> tuple[pa.RecordBatch, bytes, bytes]:
    """Return the duplicate runs, plus the runs and text of the earliest occurrences seen so far."""
    runs = np.frombuffer(run_bytes, _RUN)
    windows = _Windows(
        runs, to_binary_array(text, lengths_to_offsets(runs["n_bytes"])), width
    )
    _, merged_runs, texts = windows.join(np.zeros(len(windows.starts), np.int8))
    repeats = np.concatenate(
        [runs[runs["n_bytes"] == 0], merged_runs[merged_runs["n_bytes"] == 0]]
    )
    batch = pa.record_batch({name: repeats[name] for name in _REPEAT.names}, _REPEAT)
    return batch, merged_runs[merged_runs["n_bytes"] > 0].tobytes(), b"".join(texts)


def _to_byte_planes(runs: np.ndarray) -> bytes:
    """Transpose records into byte planes (all first bytes, then all second, etc.) to aid compression."""
    return runs.view(np.uint8).reshape(-1, _RUN.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(_RUN.itemsize, -1).T.tobytes()


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent duplicate runs into sorted ``spans``."""
    doc_window = Window.partitionBy("id", "variant").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("end", F.col("start") + F.col("n_words"))
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("id", "variant", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id", "variant")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    """Remove each span and its trailing whitespace from the text."""
    words = Words(batch["text"])
    kept_texts, n_removed = [], []
    for row, spans in enumerate(batch["removed_spans"].to_pylist()):
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        doc_start, doc_end = words.offsets[row : row + 2]
        span_bounds = [
            bound for span in spans for bound in (span["start"], span["end"])
        ]
        kept_offsets = [
            doc_start,
            *(word_starts[i] if i < len(word_starts) else doc_end for i in span_bounds),
            doc_end,
        ]
        kept_texts.append(
            b"".join(
                words.raw[start:stop]
                for start, stop in itertools.batched(kept_offsets, 2)
            )
        )
        n_removed.append(sum(span["end"] - span["start"] for span in spans))
    return {"kept_text": kept_texts, "n_words": words.counts, "n_removed": n_removed}
