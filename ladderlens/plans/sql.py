"""DuckDB SQL fragments shared across queries."""

from ladderlens.plans.dataset import MOVE, RANGE_END, RANGE_START
from ladderlens.schemas import BATTLES_FIELD, ENTITY_FIELDS, MAP_COLUMNS


def is_month(period: str = "period") -> str:
    return f"regexp_full_match({period}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"


def month_number(period: str = "period") -> str:
    return f"(try_cast({period}[1:4] AS INT) * 12 + try_cast({period}[6:7] AS INT) - 1)"


def normalize_name(name: str) -> str:
    """Mirror ``normalize_name`` in SQL. DuckDB needs special cases for dotted I and final sigma."""
    dotted_i = f"replace({name}, 'İ', 'i' || chr(775))"
    final_sigma = rf"regexp_replace({dotted_i}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"replace(replace(lower({final_sigma}), ' ', ''), '-', '')"


def entries(attribute: str, facts: str = "usage_facts") -> str:
    """Build a subquery that explodes an attribute map into rows of ``name`` and ``weight``."""
    is_nature = attribute == "natures"
    name_expr = "split_part(entry.key, ':', 1)" if is_nature else "entry.key"
    return f"""(
    SELECT entity, period, '{attribute}' AS attribute, {name_expr} AS name, entry.value AS weight
    FROM (SELECT entity, period,
                 unnest(map_entries({"spreads" if is_nature else attribute})) AS entry
          FROM {facts}))"""


def all_entries(*attributes: str, facts: str = "usage_facts") -> str:
    return (
        "("
        + " UNION ALL ".join(entries(attribute, facts) for attribute in attributes)
        + ")"
    )


MONTH = f"CASE WHEN {is_month()} THEN try_cast(period || '-01' AS DATE) END"
PERIOD_OF_FILE = "split_part(source_file, '_', 1)"
LADDER = (
    r"regexp_replace(substr(source_file, instr(source_file, '_') + 1), '\.json$', '')"
)
IN_RANGE = f"period BETWEEN '{RANGE_START}' AND '{RANGE_END}'"
ENTRIES_OF_MOVE = f"(FROM {entries('moves')} WHERE name = {normalize_name(repr(MOVE))})"
MEAN_PCT = "avg(usage_ratio) / 2 * 100"
USAGE_RANKING_ORDER = "round(usage_pct, 9) DESC NULLS LAST, entity"

N_ENTRIES = (
    "("
    + " + ".join(f"coalesce(cardinality({m}), 0)" for m in MAP_COLUMNS)
    + ")::BIGINT"
)
MAP_SIZES = ", ".join(f"cardinality({m})::INT AS n_{m}" for m in MAP_COLUMNS)
ALL_KEYS = "flatten([" + ", ".join(f"map_keys({m})" for m in MAP_COLUMNS) + "])"
ALL_WEIGHTS = "flatten([" + ", ".join(f"map_values({m})" for m in MAP_COLUMNS) + "])"
TOTAL_WEIGHT = f"list_sum({ALL_WEIGHTS})"

RANKED_NAMES = f"""(
    SELECT entity, attribute, name, sum(weight) AS total_weight,
           row_number() OVER (PARTITION BY entity, attribute
                              ORDER BY sum(weight) DESC NULLS LAST, name)::INT AS rank
    FROM {all_entries(*MAP_COLUMNS)} GROUP BY entity, attribute, name)"""

FILE_SUMMARY = """source_file, count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
       sum(raw_count)::BIGINT AS total_count, avg(usage_ratio) AS mean_usage"""

IS_USABLE = "coalesce(cardinality(data), 0) > 0 AND info.battles IS DISTINCT FROM 0"


def top_usage(facts: str) -> str:
    """Build a query that ranks the top 20 entities in ``facts`` by mean usage."""
    return f"""
    SELECT row_number() OVER (ORDER BY {USAGE_RANKING_ORDER})::INT AS rank, entity, usage_pct
    FROM (SELECT entity, {MEAN_PCT} AS usage_pct FROM {facts} GROUP BY ALL)
    QUALIFY rank <= 20 ORDER BY rank"""


def facts_from_revisions(revisions: str) -> str:
    """Build a subquery that flattens usable revisions into facts with revision ID and battles."""
    return f"""(
    SELECT revision_id, source_file, {PERIOD_OF_FILE} AS period, entry.key AS entity, battles,
           entry.value.raw_count / battles AS usage_ratio, unnest(entry.value)
    FROM (SELECT revision_id, source_file, info.battles, unnest(map_entries(data)) AS entry
          FROM {revisions} WHERE {IS_USABLE}))"""


LATEST_FACTS = facts_from_revisions(f"""(
    SELECT * FROM snapshot_revisions WHERE {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY source_file ORDER BY fetched_at DESC, revision_id DESC) = 1)""")


def _json_to_bigint(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast({value} AS BIGINT) END"""


def _json_to_double(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast({value} AS DOUBLE) END"""


def _json_to_map(value: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type({value}) = 'OBJECT'
                     AND list_has_all([{json_types}, 'NULL'], json_type({value}, '$.*'))
                    THEN try_cast({value} AS MAP(VARCHAR, {sql_type})) END"""


def stat_json(column: str) -> str:
    return f"""(stats -> '$."{ENTITY_FIELDS[column]}"')"""


BATTLES_JSON = f"""(document -> '$.info."{BATTLES_FIELD}"')"""

_WEIGHT_MAPS = ", ".join(
    _json_to_map(stat_json(m), "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE") + f" AS {m}"
    for m in MAP_COLUMNS
)


def decoded_snapshots(array_test: str) -> str:
    """Build the CTEs that parse the archive, from ``files`` through ``loaded_facts``."""
    return f"""
files AS (
    SELECT path AS source_file, modified_at, content,
           CASE WHEN json_valid(content) THEN content::JSON END AS parsed
    FROM snapshot_files WHERE ends_with(path, '.json') AND NOT contains(path, '/')),
valid_files AS (
    SELECT source_file,
           CASE WHEN json_type(parsed) = 'OBJECT' THEN [parsed] ELSE parsed -> '$[*]' END AS items
    FROM files
    WHERE json_type(parsed) = 'OBJECT' OR json_type(parsed) = 'ARRAY' AND {array_test}),
decoded AS (
    SELECT source_file, document, {_json_to_bigint(BATTLES_JSON)} AS battles,
           {_json_to_map("(document -> '$.data')", "'OBJECT'", "JSON")} AS data
    FROM (SELECT source_file, unnest(items) AS document FROM valid_files)),
listed AS (
    SELECT source_file, {PERIOD_OF_FILE} AS period, battles, entity, stats,
           {_json_to_bigint(stat_json("raw_count"))} AS raw_count,
           {_json_to_double(stat_json("usage_reported"))} AS usage_reported, {_WEIGHT_MAPS}
    FROM (SELECT source_file, battles,
                 unnest(map_keys(data)) AS entity, unnest(map_values(data)) AS stats
          FROM decoded)),
loaded_facts AS (
    SELECT * EXCLUDE (stats), raw_count / battles AS usage_ratio
    FROM listed WHERE battles IS DISTINCT FROM 0)"""


DECODED_SNAPSHOTS = decoded_snapshots(
    "list_has_all(['OBJECT'], json_type(parsed, '$[*]'))"
)

DOCUMENT_TOTALS = f"""
    list_sum([{_json_to_bigint(stat_json("raw_count"))} FOR stats IN map_values(data)])::BIGINT
        AS total_count,
    list_sum([{_json_to_double(stat_json("usage_reported"))} FOR stats IN map_values(data)])
        AS total_reported"""
