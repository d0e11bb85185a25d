"""Predefined reports that run each operator on a full table with its standard settings.

A dataset is a folder with the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``), ``benchmark`` (``item_id``, ``text``), ``labels`` (``doc_id``, ``toxic``)
and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``). Reports return digests instead of
long outputs, so runs are cheap to compare. Reference SQL is included where a result allows it.
"""

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.llm import chat, chat_audit, mixing, token_files, toxicity
from ladderlens.llm.decontamination import find_contamination
from ladderlens.llm.licenses import scan_licenses
from ladderlens.llm.near_duplicates import find_near_duplicates
from ladderlens.llm.quality import assess_quality
from ladderlens.llm.substrings import remove_repeated_passages
from ladderlens.llm.token_counts import count_tokens
from ladderlens.llm.words import sanitize_text, extract_words
from ladderlens.sources.scratch import create_scratch_folder
from ladderlens.sources.storage import escape_glob

COUNTING_MODEL = "piece_bpe_32k.model"
STORE_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Exponent applied to each marginal distribution. It upweights rare values without making it uniform.
MIXING_TARGETS = {"topic": 0.7, "lang": 0.7, "source": 0.7}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{sf_dir}/{name}.parquet"))


def conversation_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation, then hash the turns and loss mask parsed back from the output."""
    records = chat.format_conversations(read_table(spark, sf_dir, "conversations"))
    return chat_audit.digest_conversations(records)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed per document for 13-word passages found in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), width=13
    )
    normalized_text = F.array_join(extract_words(F.col("kept_text")), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampling probability and outcome for a mixture of half the tokens."""
    mixed = mix_documents(read_table(spark, sf_dir, "documents"))
    sampling_columns = F.col("rate").alias("probability"), (
        F.col("n_copies") > 0
    ).alias("sampled")
    return mixed.select("doc_id", *MIXING_TARGETS, "n_tokens", *sampling_columns)


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document and their positions."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return scanned.drop("text", "matches")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, _tokenizer(tokenizer_dir, COUNTING_MODEL), limit=4096
    ).drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.n_words")).alias("longest_match"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, line rule violations and whether it is kept."""
    return assess_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back and checksum each one's token ids."""
    return store_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by 4-word shingles and identify the one to keep per group."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.8
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix by source, language and vocabulary-based topic, using word counts as token counts."""
    text = sanitize_text()
    features = {
        "n_tokens": mixing.word_count(text),
        "topic": mixing.lexical_topic(text),
    }
    return mixing.mix_to_targets(
        docs.withColumns(features), MIXING_TARGETS, token_fraction=0.5
    )


def store_documents(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store (temporary by default) and return a checksum per stored document."""
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens")
    tokenizer_path = _tokenizer(tokenizer_dir, STORE_TOKENIZER)
    token_files.write_token_store(docs, folder, tokenizer_path, end_id=EOS_TOKEN_ID)
    stored = token_files.read_token_store(docs.sparkSession, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _windows_sql(words_sql: str, width: int) -> str:
    """Build the CTEs ``texts`` (``words`` per document) and ``places`` (``phrase`` per position)."""
    return f"""
texts AS (SELECT doc_id, coalesce(text, '') AS text, {words_sql} AS words FROM documents),
places AS (
    SELECT *, CASE WHEN count(*) OVER ahead = {width} THEN string_agg(word, ' ') OVER ahead END
        AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING))"""


CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        CASE WHEN role = 'assistant' THEN coalesce(text, '') ELSE '' END AS learned
    FROM conversations)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
        AS turns_sha256,
    sum(length(learned))::BIGINT AS loss_chars,
    sha256(string_agg(learned, '' ORDER BY turn, role, text)) AS loss_sha256
FROM turns GROUP BY conv_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_windows_sql(f"regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN_SQL})", 13)},
judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
    FROM places),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

LICENSE_LABELS_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
families(label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
found AS (
    SELECT doc_id, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS place
    FROM texts JOIN families ON list_has_all(words, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = f"""
WITH {_windows_sql(f"regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN_SQL})", 8)},
judged AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM places),
covered AS (
    SELECT doc_id FROM judged
    QUALIFY bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)),
lined AS (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, {_NON_WHITESPACE_PATTERN_SQL})] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id) USING (doc_id)
"""
