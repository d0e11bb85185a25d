"""Compute exact token counts without materializing the tokens.

Texts are split into short chunks, and a transducer processes all chunks of a batch slice in a
vectorized pass. Each chunk is summarized by a *state map* from each candidate entry state to its
exit state and emitted token count. A parallel prefix scan composes the maps of a text's chunks, so
one very long text is processed as fast as many short ones. No shuffle is required.
"""

import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.tasks import WorkerCache, apply_arrow_udf, with_struct_fields
from ladderlens.llm.transducer import (
    END_OF_TEXT,
    START_STATE,
    CountingTransducer,
    extract_merge_rules,
)
from ladderlens.llm.words import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    sanitize_text,
)

CHUNK_CHARS = 128

_WARMUP_CHARS = 12
_MAX_CACHED_TRANSITIONS = 600_000
_STATE_BITS = 32
_TOKEN_COUNT_SCHEMA = pa.schema({"n_tokens": pa.int64()})

# Detect models that normalize or trim text, or that lack the leading space or byte fallback.
_PROBE_TEXTS = ["The  quick fox ", "  12\n\tﬁＡé", "\U00013000\U00013001", "<s>", "7"]


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) columns.

    Counts match SentencePiece without BOS or EOS tokens, with special token strings treated as
    ordinary text. The model must use BPE with byte fallback and no normalization; other models
    are rejected. Null and empty texts have zero bytes and zero tokens.
    """
    model = Path(model_path).read_bytes()
    rules = extract_merge_rules(model)
    expected = map(
        len,
        sentencepiece.SentencePieceProcessor(model_proto=model).encode(_PROBE_TEXTS),
    )
    if count_tokens_per_text(
        CountingTransducer(rules), pa.array(_PROBE_TEXTS)
    ).tolist() != list(expected):
        raise ValueError(
            f"{model_path} prepares texts in a way that the transducer does not"
        )
    transducer_cache = WorkerCache(docs.sparkSession, CountingTransducer, rules)

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        transducer = transducer_cache.get()
        if transducer.n_transitions > _MAX_CACHED_TRANSITIONS:
            transducer.forget()
        return {"n_tokens": count_tokens_per_text(transducer, batch["text"])}

    docs = docs.withColumn("n_bytes", F.octet_length(sanitize_text()).cast("long"))
    docs = with_struct_fields(
        docs,
        apply_arrow_udf(
            count_batch_tokens, _TOKEN_COUNT_SCHEMA, sanitize_text().alias("text")
        ),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_per_text(
    transducer: CountingTransducer, texts: pa.Array, chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    n_chunks = lengths // chunk_chars + 1
    chunk_positions = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    remaining_chars = np.repeat(lengths, n_chunks) - chunk_positions * chunk_chars
    chunks = np.full((len(chunk_positions), chunk_chars), END_OF_TEXT, np.int32)
    code_points = np.frombuffer(
        to_bytes_and_offsets(texts)[0].decode().encode("utf-32-le"), "<i4"
    )
    chunks[np.arange(chunk_chars) < remaining_chars[:, None]] = code_points

    exit_slots, counts = _build_state_maps(
        transducer, np.ascontiguousarray(chunks.T), chunk_positions
    )
    # Hillis-Steele scan: each pass doubles the number of chunks a state map covers.
    stride = 1
    while len(active := np.flatnonzero(chunk_positions >= stride)):
        rows = active[:, None]
        slots = exit_slots[active - stride]
        exit_slots[active], counts[active] = (
            exit_slots[rows, slots],
            counts[active - stride] + counts[rows, slots],
        )
        stride *= 2
    return counts[lengths_to_offsets(n_chunks)[1:] - 1, 0]


def _build_state_maps(
    transducer: CountingTransducer, columns: np.ndarray, chunk_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each (chunk, entry state) to the next chunk's entry state and the emitted token count.

    Entry states are indexed by a per-chunk slot. The transducer converges quickly from any start
    state, so a short warm-up almost always finds the true entry state. If a chunk exits in a state
    missing from the next chunk's map, that state is added, to more chunks on each attempt, until
    none is missing.
    """
    chunks = np.arange(len(chunk_positions))
    warmup_states, _ = _run_transducer(
        transducer,
        columns[-_WARMUP_CHARS:],
        chunks - 1,
        np.full_like(chunks, START_STATE),
    )
    pending_keys = chunks << _STATE_BITS | np.where(
        chunk_positions > 0, warmup_states, START_STATE
    )
    next_chunks = np.roll(chunks, -1)
    entry_keys, exit_keys, emitted = (np.empty(0, np.int64) for _ in range(3))
    for attempt in itertools.count():
        chunk, state = np.divmod(pending_keys, 1 << _STATE_BITS)
        state, counts = _run_transducer(transducer, columns, chunk, state)
        new_exit_keys = next_chunks[chunk] << _STATE_BITS | state
        entry_keys = np.append(entry_keys, pending_keys)
        exit_keys = np.append(exit_keys, new_exit_keys)
        emitted = np.append(emitted, counts)
        missing_keys = np.setdiff1d(new_exit_keys, entry_keys)
        if not len(missing_keys):
            break
        pending_keys = np.setdiff1d(
            _propagate_missing_states(
                missing_keys, chunk_positions, min(4**attempt, len(chunks))
            ),
            entry_keys,
        )

    order = np.argsort(entry_keys)
    entry_keys, chunk = entry_keys[order], entry_keys[order] >> _STATE_BITS
    slot = np.arange(len(entry_keys)) - np.searchsorted(chunk, chunk)
    exit_slots, counts = np.zeros((2, len(chunks), slot.max() + 1), np.int64)
    exit_slots[chunk, slot] = slot[np.searchsorted(entry_keys, exit_keys[order])]
    counts[chunk, slot] = emitted[order]
    return exit_slots, counts


def _propagate_missing_states(
    missing_keys: np.ndarray, chunk_positions: np.ndarray, span: int
) -> np.ndarray:
    """Extend each missing entry state from its chunk to up to ``span`` chunks of the same text."""
    chunk, state = np.divmod(missing_keys, 1 << _STATE_BITS)
    order = np.lexsort((chunk, state))
    chunk, state = chunk[order], state[order]
    text_ends = np.append(np.flatnonzero(chunk_positions == 0), len(chunk_positions))
    stop = np.minimum(
        chunk + span, text_ends[np.searchsorted(text_ends, chunk, "right")]
    )
    stop[:-1] = np.where(
        state[1:] == state[:-1], np.minimum(stop[:-1], chunk[1:]), stop[:-1]
    )
    return concat_ranges(chunk, stop - chunk) << _STATE_BITS | np.repeat(
        state, stop - chunk
    )


def _run_transducer(
    transducer: CountingTransducer,
    columns: np.ndarray,
    chunks: np.ndarray,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(chunks), np.int64)
    for symbols in columns:
        states, emitted = transducer.step(states, symbols[chunks])
        counts += emitted
    return states, counts
