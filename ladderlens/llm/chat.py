"""Format conversations for training, with round-trip validation.

Each turn is rendered, parsed back and compared with its source. If template syntax in the text
causes a mismatch, the turn is escaped and validated again. This prevents users from injecting
assistant turns while leaving non-conflicting text unchanged.
"""

import functools
import itertools
from collections.abc import Collection, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, Turn
from ladderlens.llm.tasks import map_rows
from ladderlens.llm.words import sanitize_text
from ladderlens.operators.joins import Lookup

_LAST_SECTION = 2**63 - 1

_RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_escaped": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training records.

    Each record has the formatted ``text``, the turn counts ``n_turns`` and ``n_escaped``, and the
    loss mask ``loss_spans``: ``start:end`` code point offsets of each text from ``loss_roles``.

    A conversation normally produces one record, flagged ``is_whole``. Very large conversations are
    distributed across tasks in sections of ``section_turns`` turn numbers, then split at turn
    boundaries into parts of about ``part_chars`` characters. Concatenating the records in
    ``section`` and ``part`` order gives the full text.

    Turns are sorted by number (nulls last), with ties broken by role and text. Duplicate rows
    produce duplicate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives no records.
    """
    turn = F.col("turn").cast("long")
    section = F.floor(F.greatest(turn, F.lit(0)) / section_turns)
    df = turns.select(
        F.col("conv_id").cast("long"),
        F.when(turn.isNull(), _LAST_SECTION).otherwise(section).alias("section"),
        turn,
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    ).withColumn("conv_key", F.concat_ws("", "conv_id"))
    split_flags = df.groupBy("conv_key").agg(
        (F.min("section") < F.max("section")).alias("is_spread")
    )
    df = Lookup(split_flags.filter("is_spread")).join_to(
        df, ["conv_key"], "left", spread_by="turn"
    )
    sorted_df = (
        df.drop("conv_key")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    render = functools.partial(
        _iter_records, template, frozenset(loss_roles), part_chars
    )
    return map_rows(sorted_df, render, _RECORD_SCHEMA)


def _iter_records(
    template: ChatTemplate,
    loss_roles: frozenset,
    part_chars: int,
    in_order: Iterator[dict],
) -> Iterator[dict]:
    sections = itertools.groupby(
        in_order, itemgetter("conv_id", "section", "is_spread")
    )
    for (conv_id, section, is_multi_section), rows in sections:
        parts = _split_turns(map(itemgetter("role", "text"), rows), part_chars)
        for part, (turns, is_last) in enumerate(parts):
            is_whole = part == 0 and is_last and not is_multi_section
            metadata = {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "is_whole": is_whole,
            }
            yield metadata | _format_turns(template, loss_roles, turns)


def _split_turns(
    turns: Iterable[Turn], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    part, size = [], 0
    for role, text in turns:
        if size >= part_chars:
            yield part, False
            part, size = [], 0
        part.append((role, text))
        size += len(role) + len(text) + 1
    yield part, True


def _format_turns(
    template: ChatTemplate, loss_roles: frozenset, turns: list[Turn]
) -> dict:
    """Render turns and compute loss spans, escaping turns as needed until the text round-trips."""
    rendered = [template.render(turn) for turn in turns]
    escaped: set[int] = set()
    while template.parse(text := "".join(itertools.chain(*rendered))) != turns:
        mismatched = {
            i
            for i, turn in enumerate(turns)
            if template.parse("".join(rendered[i])) != [turn]
        }
        if mismatched <= escaped:
            raise ValueError("the template cannot read back what it has written")
        for i in mismatched:
            rendered[i] = template.render(turns[i], escaped=True)
        escaped |= mismatched

    spans, offset = [], 0
    for (role, _), (prefix, body, suffix) in zip(turns, rendered):
        start = offset + len(prefix)
        if role in loss_roles:
            spans.append({"start": start, "end": start + len(body)})
        offset = start + len(body) + len(suffix)
    return {
        "text": text,
        "loss_spans": spans,
        "n_turns": len(turns),
        "n_escaped": len(escaped),
    }
