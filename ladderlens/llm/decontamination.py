"""Benchmark contamination detection using suffix arrays over the training corpus.

Each task splits its documents into shards and builds a word-level suffix array per shard. Binary
searching it for every suffix of every benchmark item gives the longest exact matches and their
positions. A word outside the benchmark vocabulary cannot be part of a match, so it terminates a
suffix just like a document boundary. This keeps the suffixes short and fast to sort.

The benchmark is broadcast in size-bounded blocks, so the search does not shuffle the corpus.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.suffix_array import SENTINEL, SuffixArray
from ladderlens.llm.tasks import (
    WorkerCache,
    apply_arrow_udf,
    pack_rows,
    unpack_rows,
    with_struct_fields,
)
from ladderlens.llm.words import PLAIN_WORD, Words, concat_ranges, sanitize_text
from ladderlens.operators.joins import salted_join
from ladderlens.sources.scratch import materialize

_ITEM_BYTES = 64
# Searching every suffix of a long match to its end would take quadratic time, so each search stops
# after this many words and the match is extended using the next suffix's match.
_STRIDE = 128
_MATCH_TYPE = pa.struct(
    {
        "doc_word": pa.int64(),
        "n_words": pa.int64(),
        "item_id": pa.string(),
        "item_word": pa.int64(),
    }
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "matches": pa.list_(_MATCH_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 6 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find exact overlaps between documents and benchmark items (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or all words of a shorter item,
    ignoring ASCII case and punctuation. Adds ``n_words``, ``n_hit`` (words covered by matches),
    ``contaminated`` (whether there is any match) and ``item_ids`` (the sorted ids of all matched
    items, as strings). ``matches`` lists the longest matches, each with its length ``n_words`` and
    its offsets ``doc_word`` in the document and ``item_word`` in the item. Ties between items go
    to the first id. A match of more than 128 words that is repeated within the benchmark may be
    reported as overlapping segments.

    Each ``block_bytes`` of the benchmark costs one pass over the corpus, and longest matches are
    computed per block. Null and empty texts match nothing. Rows sharing an ``item_id`` count as
    one item. An item with a null id counts toward ``n_hit`` but is omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def search_block(df: DataFrame, index_cache: WorkerCache) -> DataFrame:
        def search_shard(shard: pa.RecordBatch) -> dict:
            return index_cache.get().find_in(shard["text"])

        return with_struct_fields(
            df,
            apply_arrow_udf(
                search_shard, _CONTAMINATION_SCHEMA, "text", slice_bytes=shard_bytes
            ),
        )

    packed_df = pack_rows(
        docs,
        text=sanitize_text(),
        digest=F.sha2(sanitize_text(), 256),
        id=F.col("doc_id"),
    )
    build_index = functools.partial(_BenchmarkIndex, window=window)
    blocks = (
        WorkerCache(docs.sparkSession, build_index, b)
        for b in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    result_df = search_block(packed_df, next(blocks))
    extra_match_dfs = []
    for block in blocks:
        matched_df = search_block(packed_df, block).filter(F.size("matches") > 0)
        extra_match_dfs.append(
            materialize(matched_df.select("digest", "matches", "item_ids").distinct())
        )
        block.destroy()
    if extra_match_dfs:
        result_df = _merge_matches(
            result_df, functools.reduce(DataFrame.union, extra_match_dfs)
        )
    return unpack_rows(
        result_df,
        n_words=F.col("n_words"),
        n_hit=_count_covered_words(F.col("matches")),
        contaminated=F.size("matches") > 0,
        item_ids=F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
        matches=F.col("matches"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the rest unchanged."""
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple]]:
    """Yield benchmark items in blocks of at most ``block_bytes``.

    An oversized item gets its own block. Always yields at least one block, which may be empty.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().cast("binary")
    )
    block, current_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        n_bytes = _ITEM_BYTES + len(item_id or "") + len(text)
        if block and current_bytes + n_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, bytes(text)))
        current_bytes += n_bytes
    yield block


def _merge_matches(result_df: DataFrame, extra_matches_df: DataFrame) -> DataFrame:
    array_cols = ("matches", "item_ids")
    extra_by_digest_df = extra_matches_df.groupBy("digest").agg(
        *(F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_cols)
    )
    merged_cols = {
        name: F.concat(name, F.coalesce(f"more_{name}", F.array()))
        for name in array_cols
    }
    joined_df = salted_join(
        result_df.drop("text"), extra_by_digest_df, ["digest"], "left", spread_by="id"
    )
    return joined_df.withColumns(
        {name: F.sort_array(values) for name, values in merged_cols.items()}
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted and may overlap."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["doc_word"] + match["n_words"])
        n_added = end - F.greatest(acc["end"], match["doc_word"])
        return F.struct((acc["n"] + n_added).alias("n"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("n"), zero.alias("end")), add_match
    )["n"]


class _EncodedTexts:
    """Texts encoded as one flat array of vocabulary ids (``codes``), separated by sentinels."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        word_ids = (
            pc.index_in(words.array(), vocabulary).fill_null(SENTINEL - 1).to_numpy()
            + 1
        )
        self.codes = np.insert(word_ids, words.bounds[1:], SENTINEL)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``codes`` to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


class _BenchmarkIndex:
    """Benchmark items, tokenized and encoded for suffix array search."""

    def __init__(self, items: list[tuple], window: int):
        items = sorted(
            set(items), key=lambda item: (item[0] is None, item[0] or "", item[1])
        )
        self._ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = Words(
            pa.array([text for _, text in items], pa.binary()), PLAIN_WORD, fold=True
        )
        self._vocabulary = words.array().unique()
        self._row = _EncodedTexts(words, self._vocabulary)
        self._window_at = np.repeat(np.minimum(words.counts, window), words.counts + 1)
        self._stride = max(window, _STRIDE)

    def find_in(self, texts: pa.Array) -> dict:
        words = Words(texts, PLAIN_WORD, fold=True)
        shard = _EncodedTexts(words, self._vocabulary)
        suffix_array = SuffixArray(shard.codes)
        match_lengths, benchmark_starts = np.zeros((2, len(shard.codes)), np.int32)
        items_by_doc = [set() for _ in range(len(texts))]
        search_steps = itertools.islice(
            suffix_array.search(self._row.codes), self._stride
        )
        for length, (starts, low, high) in enumerate(search_steps, 1):
            is_match = length >= self._window_at[starts]
            starts = starts[is_match]
            low = low[is_match]
            high = high[is_match]
            # Suffixes with a common prefix share a range, so deduplicate to visit each range once.
            _, unique_indices = np.unique(low, return_index=True)
            range_sizes = high[unique_indices] - low[unique_indices]
            positions = suffix_array.places[
                concat_ranges(low[unique_indices], range_sizes)
            ]
            match_lengths[positions], benchmark_starts[positions] = length, np.repeat(
                starts[unique_indices], range_sizes
            )
            is_new = length == self._window_at[starts]
            if is_new.any():
                items_by_range = _group_values_by_key(
                    low[is_new], self._row.locate(starts[is_new])[0]
                )
                docs_by_range = _group_values_by_key(
                    np.repeat(low[unique_indices], range_sizes),
                    shard.locate(positions)[0],
                )
                for range_start, matched_items in items_by_range.items():
                    for doc_index in docs_by_range[range_start]:
                        items_by_doc[doc_index] |= matched_items
        item_indices = pa.array(map(list, items_by_doc), pa.list_(pa.int64()))
        return {
            "n_words": words.counts,
            "matches": self._matches(shard, match_lengths, benchmark_starts),
            "item_ids": pa.ListArray.from_arrays(
                item_indices.offsets, self._ids.take(item_indices.values)
            ),
        }

    def _matches(
        self,
        shard: _EncodedTexts,
        match_lengths: np.ndarray,
        benchmark_starts: np.ndarray,
    ) -> pa.Array:
        """Return each text's matches, excluding those contained in an earlier match."""
        positions = np.flatnonzero(match_lengths)
        is_continued = (match_lengths[positions] == self._stride) & (
            benchmark_starts[positions + 1] == benchmark_starts[positions] + 1
        )
        chain_ends = positions[~is_continued]
        next_end = chain_ends[np.searchsorted(chain_ends, positions)]
        match_lengths[positions] = np.maximum(
            match_lengths[positions], next_end - positions + match_lengths[next_end]
        )
        running_max_end = np.maximum.accumulate(positions + match_lengths[positions])
        positions = positions[np.diff(running_max_end, prepend=0) > 0]
        item_indices, item_offsets = self._row.locate(benchmark_starts[positions])
        fields = [
            shard.locate(positions)[1],
            match_lengths[positions],
            self._ids.take(item_indices),
            item_offsets,
        ]
        matches = pa.record_batch(
            fields, schema=pa.schema(_MATCH_TYPE)
        ).to_struct_array()
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, shard.bounds), matches
        )


def _group_values_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, set[int]]:
    groups: dict[int, set[int]] = {}
    for key, value in zip(keys.tolist(), values.tolist()):
        groups.setdefault(key, set()).add(value)
    return groups
