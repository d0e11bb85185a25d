"""Line-level quality filtering: drop non-prose lines, then assess how much text was removed.

A page with a menu above a good article keeps the article, while a page that is mostly menu is
rejected. Each document is evaluated independently, so no shuffle is needed.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.tasks import apply_arrow_udf, let, with_struct_fields
from ladderlens.llm.words import Words, lengths_to_offsets, sort_windows, sanitize_text

LineRule = Callable[[Column], Column]

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Phrases common in the notices and buttons around a web page's main content.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "add to cart",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign in to",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"[.!?…:;][\"'”’»)\]]*(\s|$)|[。！？؟।]"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›•·]\s"
_CHARS_PER_MENU_ITEM = 40
_CHARS_PER_SYMBOL = 10
_MAX_BOILERPLATE_CHARS = 200
_MIN_PHRASE_CHARS = 20


def is_unpunctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation."""
    return ~line.rlike(_SENTENCE_END_PATTERN)


def is_overpunctuated(line: Column) -> Column:
    """Check whether symbols and doubled ``!`` or ``?`` make up more than 10% of the line."""
    n_symbols = F.regexp_count(line, F.lit(f"{SYMBOL_PATTERN}|[!?][!?]"))
    return n_symbols * _CHARS_PER_SYMBOL > F.length(line)


def is_shouted(line: Column) -> Column:
    """Check whether the line has multiple uppercase words and no lowercase letters."""
    return ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}{2}\p{Punct}*+\s++\p{Lu}{2}")


def is_stuttered(line: Column) -> Column:
    """Check whether the line has two consecutive runs of four identical words."""
    return line.rlike(r"(?<!\S)(\S++)(?: \1){3} (\S++)(?: \2){3}(?!\S)")


def is_navigation(line: Column) -> Column:
    """Check whether the line is a list of short items, such as a menu or breadcrumbs."""
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
    return let(
        n_separators,
        lambda n: (n > 0) & (F.length(line) / (n + 1) < _CHARS_PER_MENU_ITEM),
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a known boilerplate phrase."""
    return (F.length(line) <= _MAX_BOILERPLATE_CHARS) & F.lower(line).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "unpunctuated": is_unpunctuated,
    "overpunctuated": is_overpunctuated,
    "shouted": is_shouted,
    "stuttered": is_stuttered,
}


def assess_quality(
    docs: DataFrame,
    *,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_pct: int = 40,
    min_words: int = 20,
    max_repeat_pct: int = 30,
) -> DataFrame:
    """Clean each document line by line and flag whether it passes the quality checks.

    These columns describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by an 8-gram that occurs more than once in the text). ``base_failed`` flags a text with
    fewer than ``min_words`` words, or with more than ``max_repeat_pct`` of them repeated.

    ``clean_text`` excludes lines that violate any of the ``rules``, and later duplicates of lines
    of 20 characters or more. Blank lines are preserved. ``broken_rules`` lists the first rule each
    removed line violated, and ``lost_chars`` counts the non-whitespace characters removed. A
    document is ``kept`` unless it failed the base check or lost more than ``max_lost_pct`` of
    ``word_chars``.

    A document exactly at a threshold passes. Null or empty text has all counts 0 and is too short.
    """
    docs = with_struct_fields(
        docs,
        apply_arrow_udf(
            _measure_repetition, _REPETITION_SCHEMA, sanitize_text().alias("text")
        ),
    )
    cleaning_result = let(sanitize_text(), lambda text: _apply_line_rules(text, rules))
    # A generator blocks predicate pushdown, so filtering on the result cannot rerun the cleaning.
    docs = with_struct_fields(docs, F.explode(F.array(cleaning_result)))
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= max_lost_pct * F.col("word_chars")
    return docs.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _apply_line_rules(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def check_line(line: Column) -> Column:
        violation = F.when(~_has_word(line), F.lit(None).cast("string"))
        for name, rule in rules.items():
            violation = violation.when(rule(line), name)
        return F.struct(line.alias("line"), violation.alias("broken"))

    def summarise(
        checked_lines: Column, clean_text: Column, word_chars: Column
    ) -> Column:
        non_blank_lines = F.filter(checked_lines["line"], _has_word)
        lost_chars = F.when(clean_text == text, 0).otherwise(
            word_chars - _count_word_chars(clean_text)
        )
        return F.struct(
            word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            clean_text.alias("clean_text"),
            F.sort_array(
                F.array_compact(F.array_distinct(checked_lines["broken"]))
            ).alias("broken_rules"),
            lost_chars.alias("lost_chars"),
        )

    def clean_and_summarise(checked_lines: Column) -> Column:
        valid_lines = F.filter(checked_lines, lambda entry: entry["broken"].isNull())[
            "line"
        ]
        clean_text = F.array_join(_deduplicate_lines(valid_lines), "\n")
        summary_inputs = F.struct(
            clean_text.alias("clean"), _count_word_chars(text).alias("word_chars")
        )
        return let(
            summary_inputs,
            lambda inputs: summarise(
                checked_lines, inputs["clean"], inputs["word_chars"]
            ),
        )

    return let(F.transform(F.split(text, "\n"), check_line), clean_and_summarise)


def _deduplicate_lines(lines: Column) -> Column:
    """Keep the first occurrence of each line. An index suffix exempts short and blank lines."""

    def build_dedup_key(line: Column, index: Column) -> Column:
        is_phrase = (F.length(line) >= _MIN_PHRASE_CHARS) & _has_word(line)
        return F.when(is_phrase, line).otherwise(F.concat_ws("\n", line, index))

    distinct_keys = F.array_distinct(F.transform(lines, build_dedup_key))
    return F.transform(distinct_keys, lambda line: F.substring_index(line, "\n", 1))


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _count_word_chars(text: Column) -> Column:
    return (F.length(text) - F.regexp_count(text, F.lit(r"\s"))).cast("long")


_REPETITION_SCHEMA = pa.schema({"n_words": pa.int64(), "n_repeat_words": pa.int64()})


def _measure_repetition(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    codes, vocabulary = words.coded()
    # Give each document its own code range, so windows only match within the same document.
    doc_codes = codes + np.repeat(
        np.arange(batch.num_rows) * len(vocabulary), words.counts
    )
    starts, _ = words.windows(REPEAT_WINDOW)
    order, group_sizes = sort_windows(doc_codes, starts, REPEAT_WINDOW)
    repeated_starts = starts[order[np.repeat(group_sizes > 1, group_sizes)]]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return {
        "n_words": words.counts,
        "n_repeat_words": np.diff(lengths_to_offsets(is_covered)[words.bounds]),
    }
