"""License notice detection using a positional inverted index of rare words.

1. Compute the inverse document frequency (IDF) of every template word over the corpus.
2. Index each template by the two rarest words of its rarest key phrase, with their positions.
3. Look up the postings for each indexed word in a document. Each posting implies a start position
   for the key phrase, and a position implied by both words is a candidate.
4. Accept a candidate if all of the template's key phrases occur at their expected positions.

A match must contain the indexed key phrase exactly, so the index has no false negatives. Its size
depends only on the templates, and it is embedded in the query plan. Only the counts in step 1 are
shuffled. Uses only built-in Spark functions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlens.llm.license_templates import TEMPLATES, LicenseTemplate
from ladderlens.llm.tasks import let, with_struct_fields
from ladderlens.llm.words import PLAIN_WORD, sanitize_text, extract_words

# Spans are relative to the first word of the indexed key phrase and include the slack.
_SPAN_FIELDS = "first: int, length: int"
_TEMPLATE_ENTRIES_TYPE = f"""array<struct<
    label: string, is_base: boolean, {_SPAN_FIELDS},
    key_phrases: array<struct<{_SPAN_FIELDS}, text: string>>,
    words: array<struct<word: string, share: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Match license templates against each document, ignoring ASCII case and punctuation.

    Adds ``n_words`` and ``matches``. Each match has a ``label``, a ``score`` (the IDF-weighted
    fraction of template words found nearby) and a ``start`` (the zero-based word offset of the
    indexed key phrase). The ``labels`` column holds the sorted, comma-separated distinct labels,
    and the ``score`` column holds the highest score, or 0 without a match.

    ``base_labels``, ``n_base`` (match count), ``first_word`` and ``last_word`` (minimum and maximum
    start, null without a match) cover base templates only. Overlapping matches all count. A null
    or empty text has no words and no matches.

    Passing a precomputed :func:`license_idf` saves a corpus pass and does not affect the labels.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    index = _TemplateIndex(templates, idf or license_idf(docs, templates))

    def scan(words: Column) -> Column:
        return let(
            index.matches(words), lambda matches: _summarize_matches(words, matches)
        )

    return with_struct_fields(docs, let(_words(), scan))


def license_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = F.array_intersect(
        _words(), _nested_literal(vocabulary, "array<string>")
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")))
        .groupBy("col")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class _TemplateIndex:
    """Postings for each template's two indexed words, plus the data to verify candidates.

    A candidate is encoded as one integer: ``start * n_templates + template_id``. A posting is the
    offset to add to ``word_position * n_templates`` to get that integer.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]):
        self._size = len(templates)
        self._rarest = defaultdict(list)
        self._second = defaultdict(list)
        entries = []
        for template_id, template in enumerate(templates):
            word_idfs = [idf[word] for word in template.words]
            phrase = max(
                template.key_phrases,
                key=lambda positions: max(word_idfs[i] for i in positions),
            )
            anchors = sorted(phrase, key=word_idfs.__getitem__, reverse=True)[:2]
            for postings, pos in (
                (self._rarest, anchors[0]),
                (self._second, anchors[-1]),
            ):
                postings[template.words[pos]].append(
                    template_id - (pos - phrase.start) * self._size
                )
            entries.append(_build_template_entry(template, phrase.start, idf))
        self._entries = _nested_literal(entries, _TEMPLATE_ENTRIES_TYPE)

    def matches(self, words: Column) -> Column:
        def filter_by_second_word(rarest_hits: Column) -> Column:
            common_hits = F.array_intersect(
                rarest_hits, self._look_up(words, self._second)
            )
            return F.when(F.size(rarest_hits) > 0, common_hits).otherwise(rarest_hits)

        def verify_candidate(candidate: Column) -> Column:
            entry_expr = self._entries[F.pmod(candidate, F.lit(self._size)).cast("int")]
            return let(
                entry_expr,
                lambda entry: _match_template(
                    words, F.floor(candidate / self._size), entry
                ),
            )

        candidates = let(self._look_up(words, self._rarest), filter_by_second_word)
        return F.sort_array(F.array_compact(F.transform(candidates, verify_candidate)))

    def _look_up(self, words: Column, postings: Mapping[str, list[int]]) -> Column:
        postings_map = _nested_literal(postings, "map<string, array<bigint>>")
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*postings), pos)
        )

        def get_candidates(pos: Column) -> Column:
            return F.transform(
                postings_map[words[pos]], lambda p: pos.cast("long") * self._size + p
            )

        return F.flatten(F.transform(F.array_compact(positions), get_candidates))


def _build_template_entry(
    template: LicenseTemplate, origin: int, idf: Mapping[str, float]
) -> dict:
    def build_span(positions: range, slack: int) -> dict:
        return {
            "first": positions.start - origin - slack,
            "length": len(positions) + 2 * slack,
        }

    def build_key_phrase(positions: range) -> dict:
        text = " ".join(template.words[pos] for pos in positions)
        slack = 0 if positions.start == origin else template.slack
        return {**build_span(positions, slack), "text": f" {text} "}

    distinct_words = sorted(set(template.words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "is_base": template.is_base,
        **build_span(range(len(template.words)), template.slack),
        "key_phrases": [
            build_key_phrase(positions) for positions in template.key_phrases
        ],
        "words": [
            {"word": word, "share": idf[word] / total_idf} for word in distinct_words
        ],
    }


def _match_template(words: Column, start: Column, entry: Column) -> Column:
    """Return the template's match at ``start``, or null if a key phrase is missing."""

    def slice_words(span: Column) -> Column:
        first = F.greatest(start + span["first"], F.lit(0))
        length = F.greatest(start + span["first"] + span["length"] - first, F.lit(0))
        return F.slice(words, (first + 1).cast("int"), length.cast("int"))

    def contains_phrase(phrase: Column) -> Column:
        return F.concat_ws(" ", F.lit(""), slice_words(phrase), F.lit("")).contains(
            phrase["text"]
        )

    def compute_score(span_words: Column) -> Column:
        matched_terms = F.filter(
            entry["words"], lambda term: F.array_contains(span_words, term["word"])
        )
        return F.round(
            F.aggregate(matched_terms["share"], F.lit(0.0), lambda acc, x: acc + x), 6
        )

    match = F.struct(
        start.alias("start"),
        entry["label"].alias("label"),
        entry["is_base"].alias("is_base"),
        let(slice_words(entry), compute_score).alias("score"),
    )
    return F.when(F.forall(entry["key_phrases"], contains_phrase), match)


def _summarize_matches(words: Column, matches: Column) -> Column:
    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    base_matches = F.filter(matches, lambda match: match["is_base"])
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _words() -> Column:
    return extract_words(sanitize_text(), PLAIN_WORD, fold=True)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON. Constant folding ensures it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
