"""Store a corpus as binary token ids, giving trainers random access to individual tokens.

A *token store* is a folder of ``.dac`` files and a Parquet ``manifest`` table, which lists the files
in order with their starting token offsets. Each file is a sequence of little-endian 64-bit words: a
magic number, the document count, the non-null document id count, those ids, each document's end
offset, and the tokens as directly addressable codes (see :mod:`ladderlens.llm.dac`).

Texts are range-partitioned by document id in a single shuffle. Each task then encodes and writes
its own files. Every task attempt uses unique file names, and only files in the manifest belong to
the store, so failed or duplicate attempts are harmless. The manifest is written last.
"""

import functools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladderlens.llm import dac
from ladderlens.llm.tasks import (
    SLICE_BYTES,
    WorkerCache,
    slice_batch,
    slice_text_batches,
)
from ladderlens.llm.token_encoder import ID, TokenEncoder
from ladderlens.llm.words import to_binary_array, sanitize_text
from ladderlens.operators.joins import Lookup
from ladderlens.operators.ranking import with_running_total
from ladderlens.session import parallelism
from ladderlens.sources.scratch import materialize
from ladderlens.sources.storage import Location, escape_glob
from ladderlens.sources.task_io import resolve_filesystem

MAGIC = int.from_bytes(b"TOKDAC01", "little")

_PAGE_BITS = 20
_WRITTEN_FILE_SCHEMA = pa.schema(
    {
        "task": pa.int64(),
        "number": pa.int64(),
        "file": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    file_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    Returns the manifest: one row per ``file`` with its ``start``, ``n_docs``, ``n_tokens`` and
    ``n_bytes``. Files roll over once they reach ``file_tokens`` tokens, but never mid-document.
    Raises ``FileExistsError`` if the folder already contains a manifest.

    Null and empty texts are encoded as just ``end_id``. Every row is written, with duplicate ids in
    a deterministic order and null ids last. Other columns are ignored. Empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    location = Location(docs.sparkSession, folder)
    if (location / "manifest").exists():
        raise FileExistsError(f"{location} already holds a token store")
    location.make_folder()
    encoder = WorkerCache(
        spark, TokenEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    write_partition = functools.partial(
        _write_files, str(location), encoder, end_id, file_tokens
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    written_files = materialize(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_WRITTEN_FILE_SCHEMA))
    )
    file_offsets = with_running_total(
        written_files, [], ["task", "number"], F.col("n_tokens"), "end"
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    manifest = file_offsets.select("file", start, "n_docs", "n_tokens", "n_bytes")
    manifest.write.parquet(str(location / "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(escape_glob(str(Location(spark, folder) / "manifest")))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    Token ids are packed as little-endian uint32 values, readable with ``numpy.frombuffer``.
    """
    read_partition = functools.partial(_read_files, str(Location(spark, folder)))
    manifest = read_manifest(spark, folder).repartitionByRange(
        parallelism(spark), "start"
    )
    return manifest.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Read the ``token_id`` at each distinct, in-range ``position`` using random access."""
    spark = positions.sparkSession
    store_uri = str(Location(positions.sparkSession, folder))
    last_position = F.col("start") + F.col("n_tokens") - 1
    pages = F.sequence(
        F.shiftright("start", _PAGE_BITS), F.shiftright(last_position, _PAGE_BITS)
    )
    file_lookup = Lookup(
        read_manifest(spark, folder).withColumn("page", F.explode(pages))
    )

    def read_page_tokens(group: pa.Table) -> pa.Table:
        offsets = group["position"].to_numpy() - group["start"].to_numpy()
        ids = TokenFile(store_uri, group["file"][0].as_py()).codes.take(offsets)
        return pa.table(
            {"position": group["position"], "token_id": ids.astype(np.int64)}
        )

    requested = positions.select(F.col("position").cast("long")).distinct()
    requested = requested.withColumn("page", F.shiftright("position", _PAGE_BITS))
    return (
        file_lookup.join_to(requested, ["page"], spread_by="position")
        .where(F.col("position").between(F.col("start"), last_position))
        .select("file", "page", "start", "position")
        .groupBy("file", "page")
        .applyInArrow(read_page_tokens, "position long, token_id long")
    )


class TokenFile:
    """Reader for one token file. ``doc_ids[i]`` spans ``bounds[i]:bounds[i + 1]`` in ``codes``.

    ``folder`` must include its URI scheme. Local files are memory-mapped; others are read in full.
    """

    def __init__(self, folder: str, name: str):
        filesystem, root = resolve_filesystem(folder)
        is_local = isinstance(filesystem, arrow_fs.LocalFileSystem)
        with (pa.memory_map if is_local else filesystem.open_input_file)(
            f"{root}/{name}"
        ) as source:
            words = np.frombuffer(source.read_buffer(), dac.WORD)
        if len(words) < 3 or words[0] != MAGIC:
            raise ValueError(f"{name} is no token file")
        n_docs, n_doc_ids = words[1:3].tolist()
        doc_ids, end_offsets, codes = np.split(
            words[3:], [n_doc_ids, n_doc_ids + n_docs]
        )
        null_ids = pa.nulls(n_docs - n_doc_ids, pa.int64())
        self.doc_ids = pa.concat_arrays([pa.array(doc_ids.astype(np.int64)), null_ids])
        self.bounds = np.insert(end_offsets.astype(np.int64), 0, 0)
        self.codes = dac.DirectlyAddressableCodes(codes)


def _write_files(
    folder: str, encoder: WorkerCache, end_id: int, file_tokens: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, parts in enumerate(
        _encode_file_parts(encoder, end_id, file_tokens, batches)
    ):
        doc_ids, lengths, ids = map(np.concatenate, zip(*parts))
        parts.clear()
        header = np.array([MAGIC, len(lengths), len(doc_ids)], dac.WORD)
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}.dac"
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            sections = (header, doc_ids, np.cumsum(lengths), dac.encode(ids))
            n_bytes = sum(
                stream.write(section.astype(dac.WORD)) for section in sections
            )
        row = (partition_id, file_index, name, len(lengths), len(ids), n_bytes)
        yield pa.record_batch([[value] for value in row], schema=_WRITTEN_FILE_SCHEMA)


def _encode_file_parts(
    encoder: WorkerCache, end_id: int, file_tokens: int, batches: Iterator
) -> Iterator[list]:
    """Yield a list of (document ids, token counts, token ids) tuples for each output file."""
    parts, n_tokens = [], 0
    for batch in slice_text_batches(batches, min(SLICE_BYTES, file_tokens)):
        ids, offsets = encoder.get().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        parts.append(
            (batch["doc_id"].drop_null().to_numpy().copy(), np.diff(offsets) + 1, ids)
        )
        n_tokens += len(ids)
        if n_tokens >= file_tokens:
            yield parts
            parts, n_tokens = [], 0
    if parts:
        yield parts


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(folder, entry["file"])
        ids = to_binary_array(
            token_file.codes.decode().astype(ID), token_file.bounds * ID.itemsize
        )
        lengths = np.diff(token_file.bounds)
        columns = [
            token_file.doc_ids,
            entry["start"] + token_file.bounds[:-1],
            lengths,
            ids,
        ]
        yield from slice_batch(
            pa.record_batch(columns, schema=_DOCUMENT_SCHEMA), lengths * ID.itemsize
        )
