"""Compute digests of formatted conversations to check a training set against its source or a copy."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ladderlens.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from ladderlens.llm.tasks import map_rows

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(
    records: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one digest row per conversation, using only its formatted text and loss masks.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans.

    Single-record conversations are hashed before the shuffle. SHA-256 is sequential, so the parts
    of a split conversation are streamed through a single task, one record at a time.
    """
    records = records.select(
        "conv_id", "section", "part", "is_whole", "text", "loss_spans"
    )
    intermediate_schema = to_arrow_schema(records.schema).append(
        pa.field("digest", pa.struct(_DIGEST_SCHEMA))
    )

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["is_whole"]:
                digest = _digest_conversation(template, row["conv_id"], [row])
                yield {"conv_id": row["conv_id"], "digest": digest}
            else:
                yield row

    def finalize_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digest), parts in itertools.groupby(
            rows, itemgetter("conv_id", "digest")
        ):
            yield digest or _digest_conversation(template, conv_id, parts)

    partitioned_df = map_rows(records, digest_unsplit, intermediate_schema).repartition(
        "conv_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "section", "part")
    return map_rows(sorted_df, finalize_digests, _DIGEST_SCHEMA)


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, records: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for record in records:
        turns = template.parse(record["text"])
        if turns is None:
            raise ValueError(f"conversation {conv_id} does not follow the template")
        for role, text in turns:
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in record["loss_spans"]:
            loss_text = template.unescape(record["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_turns += len(turns)
        formatted_chars += len(record["text"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
