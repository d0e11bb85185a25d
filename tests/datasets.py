"""Small test datasets. All names and malformed files are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ladderlens.schemas import ENTITY_FIELDS, MAP_COLUMNS

STATS = [
    ("raw_count", pa.int64()),
    ("usage_reported", pa.float64()),
    *((name, pa.map_(pa.string(), pa.float64())) for name in MAP_COLUMNS),
]
SCHEMAS = {
    "usage_facts": pa.schema(
        [
            ("entity", pa.string()),
            *STATS,
            ("usage_ratio", pa.float64()),
            ("period", pa.string()),
            ("source_file", pa.string()),
        ]
    ),
    "snapshot_files": pa.schema(
        {"path": pa.string(), "modified_at": pa.timestamp("us"), "content": pa.string()}
    ),
    "snapshot_revisions": pa.schema(
        {
            "revision_id": pa.int64(),
            "source_file": pa.string(),
            "fetched_at": pa.timestamp("us"),
            "info": pa.struct({"battles": pa.int64()}),
            "data": pa.map_(pa.string(), pa.struct(STATS)),
        }
    ),
    "report_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "kind": pa.string(),
            "subject": pa.string(),
            "entities": pa.list_(pa.string()),
            "start_period": pa.string(),
            "end_period": pa.string(),
            "top_n": pa.int32(),
        }
    ),
}

ENTITIES = [
    *(
        "Vorrukai",
        "vorrukai",
        " Vorrukai",
        "Quillomar",
        "Tessavel-Dusk",
        "Tessavel Dusk",
        "",
        "- ",
    ),
    *("Écla", "Écla", "～", "\U0001f600"),
    *(f"Beast{number}" for number in range(14)),
]
MONTHS = [
    "2019-12",
    "2022-01",
    "2022-02",
    "2022-05",
    "2023-12",
    "2024-12",
    "2025-01",
    "2025-10",
]
EDGE_CASE_PERIODS = [
    *("", "2022-7", "2022-13", "2023-12-15"),
    *("final", "007", "2022-01\n", "a=b%20", "x" * 240),
]
LADDERS = ["open-0", "a_b", "c.json"]
ATTRIBUTE_KEYS = [
    "",
    "veilstepward",
    "Veil-Step Ward",
    "king'sguard",
    "éclat",
    "orb",
    "jab",
    "hex",
]
SPREADS = [
    *(
        "Keen:252/4/0/0/0/252",
        "Keen:0/0/252/252/4/0",
        "Calm:004/0/252/0/252/0",
        ":1/2/3/4/5/6",
    ),
    *(
        "",
        "Plain",
        "Keen:1:2",
        "Keen:1/2/3/4/5",
        "Keen:1/2/3/4/5/6\n",
        "Keen:1000/2/3/4/5/6",
    ),
]
WEIGHTS = [None, 0.0, -2.5, 0.25, 1.0, 1.0, 2.0, 3.0, 7.5, 40.0]
COUNTS = [None, 0, 1, 3, 3, 8, 20, 45, 3_000_000_000]

_VALID_SNAPSHOT = (
    '{"info": {"number of battles": 10}, "data": {"Vorrukai": {"Raw count": 4}}}'
)
MALFORMED_FILES = [
    *("", " \t\r\n", "{}", "[]", "null", "5", "<html>Busy</html>", '{"data": {}}'),
    *(
        _VALID_SNAPSHOT[:-1],
        _VALID_SNAPSHOT + " and more",
        _VALID_SNAPSHOT + _VALID_SNAPSHOT,
        f"{_VALID_SNAPSHOT},{_VALID_SNAPSHOT}",
        _VALID_SNAPSHOT.replace('"', "'"),
    ),
    *(
        f"[{_VALID_SNAPSHOT}, null]",
        f"[{_VALID_SNAPSHOT}, 5]",
        f"[[{_VALID_SNAPSHOT}]]",
        f"[{_VALID_SNAPSHOT}, {{}}]",
    ),
    f"[{_VALID_SNAPSHOT}, {_VALID_SNAPSHOT.replace('10', '0')}]",
    *(
        _VALID_SNAPSHOT.replace("10", value)
        for value in ("0", "-5", "null", "10.0", '"10"', "10 x")
    ),
    *(
        _VALID_SNAPSHOT.replace("4", value)
        for value in ("2.5", "1e2", '"4"', "true", "[4]", "9" * 20)
    ),
    '{"info": 3, "data": {"Vorrukai": {"Raw Count": 4, "usage": 0.5, "Peaks": [1, {"a": 2}]}}}',
    '{"data": {"Vorrukai": {"Items": {"orb": 1, "jab": "n/a"}, "Moves": {"hex": 2}}, "B": null}}',
    '{"data": {"Vorrukai": {"Usage": "NaN", "Moves": [1], "Items": {"orb": {"deep": 1}}}}}',
    '{"data": {"Vorrukai": 5, "Beast1": {"Raw count": 2}}, "info": {"number of battles": 4}}',
    '{"data": [{"Vorrukai": {"Raw count": 2}}], "info": {"number of battles": 4}}',
]
EDGE_CASE_PATHS = [
    *(
        "2025-10_open-0.json",
        "stats.json",
        "2022-7_a.json",
        "2022-01_a [1] (2) {3}.json",
    ),
    *("2022-01_50%+x#?*.json", "_under.json", ".dotted.json", "2022-02_12:30.json"),
    *(
        "2022-02_é～\U0001f600.json",
        "2022-02_\N{NO-BREAK SPACE}.json",
        "2022-02_a\\b,c%C2.json",
    ),
    *("notes.txt", "2022-01_a.JSON", "2022-01_a.json.tmp", "older/2022-01_a.json"),
    *("year=2020/2020-01_a.json", "folder.json/2022-01_a.json"),
]


def write(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet files. Any table not provided is written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    """Write a dataset with many ties, nulls, duplicates, unusual names and malformed files."""
    rng = random.Random(seed)
    file_names = [f"{period}_{ladder}.json" for period in MONTHS for ladder in LADDERS]
    loaded_files = rng.sample(file_names, 17) + [
        f"{period}_open-0.json" for period in EDGE_CASE_PERIODS
    ]
    return write(
        folder,
        usage_facts=_random_facts(rng, [*loaded_files, "stats.json"]),
        snapshot_files=_random_files(
            rng, sorted({*EDGE_CASE_PATHS, *rng.sample(file_names, 6)})
        ),
        snapshot_revisions=_random_revisions(
            rng, [*rng.sample(file_names, 5), "_open-0.json", "stats.json"]
        ),
        report_requests=_random_requests(rng),
    )


def _random_stats(rng: random.Random) -> dict:
    def random_weights(keys: list[str]) -> dict | None:
        sampled_keys = rng.sample(keys, rng.randrange(min(len(keys), 9)))
        return (
            None
            if rng.random() < 0.15
            else {key: rng.choice(WEIGHTS) for key in sampled_keys}
        )

    keys_by_column = {"teammates": ENTITIES + ["Stranger"], "spreads": SPREADS}
    maps = {
        name: random_weights(keys_by_column.get(name, ATTRIBUTE_KEYS))
        for name in MAP_COLUMNS
    }
    return {
        "raw_count": rng.choice(COUNTS),
        "usage_reported": rng.choice([None, 0.5]),
        **maps,
    }


def _random_entity_stats(rng: random.Random) -> dict:
    entities = ["Vorrukai", *rng.sample(ENTITIES, rng.randrange(20))]
    return {entity: _random_stats(rng) for entity in entities}


def _random_facts(rng: random.Random, files: list[str]) -> list[dict]:
    facts = [
        {
            "entity": entity,
            **stats,
            "usage_ratio": rng.choice([None, 0.0, 0.1, 0.2, 0.3, 0.75, 2.0, 2.5, -0.5]),
            "period": file.split("_")[0],
            "source_file": file,
        }
        for file in files
        for entity, stats in _random_entity_stats(rng).items()
    ]
    duplicates = rng.choices(facts, k=25)
    reordered_duplicates = [
        row | {"moves": dict(reversed((row["moves"] or {}).items()))}
        for row in duplicates
    ]
    conflicting_rows = [row | {"raw_count": 77} for row in duplicates[:5]]
    return facts + duplicates + reordered_duplicates + conflicting_rows


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 2, 28, 12) + timedelta(
        hours=12 * rng.choice([0, 1, 1, 2, 70, 3000])
    )


def _random_files(rng: random.Random, paths: list[str]) -> list[dict]:
    def random_document() -> dict:
        data = {
            entity: {ENTITY_FIELDS[column]: value for column, value in stats.items()}
            for entity, stats in _random_entity_stats(rng).items()
        }
        return {
            "info": {"number of battles": rng.choice([16, 40, 2**33])},
            "data": data,
        }

    contents = {
        f"2022-05_damaged{n}.json": text for n, text in enumerate(MALFORMED_FILES * 2)
    }
    for path in paths:
        payload = (
            [random_document(), random_document()]
            if rng.random() < 0.3
            else random_document()
        )
        indent = rng.choice([None, 1])
        ensure_ascii = rng.random() < 0.5
        contents[path] = json.dumps(payload, indent=indent, ensure_ascii=ensure_ascii)
    return [
        {"path": path, "modified_at": _random_timestamp(rng), "content": content}
        for path, content in contents.items()
    ]


def _random_revisions(rng: random.Random, files: list[str]) -> list[dict]:
    revisions = [
        {
            "revision_id": revision_id,
            "source_file": rng.choice(files),
            "fetched_at": _random_timestamp(rng),
            "info": rng.choice(
                [None, *({"battles": battles} for battles in (None, 0, 8, 8, 50))]
            ),
            "data": rng.choice(
                [
                    None,
                    {},
                    _random_entity_stats(rng),
                    _random_entity_stats(rng),
                    _random_entity_stats(rng) | {"Beast1": None},
                ]
            ),
        }
        for revision_id in rng.sample(range(1000), 45)
    ]
    return revisions + rng.choices(revisions, k=12)


def _random_requests(rng: random.Random) -> list[dict]:
    kinds = [
        *MAP_COLUMNS,
        "Items",
        "",
        *["top_usage", "move_history", "usage_trend"] * 4,
    ]
    moves = ["Veil-Step Ward", "King's Guard", "ÉCLAT", " - ", "J\tab", "İ AΣ", None]
    entity_names = [*ENTITIES[:8], "Nobody", None]
    period_bounds = [
        None,
        None,
        None,
        "2022-01-01",
        "2000",
        "zzz",
        *MONTHS,
        *EDGE_CASE_PERIODS[:4],
    ]
    return [
        {
            "request_id": request_id,
            "kind": (kind := rng.choice(kinds)),
            "subject": rng.choice(moves if kind == "move_history" else entity_names),
            "entities": rng.choice([None, [], *[rng.choices(entity_names, k=4)] * 4]),
            "start_period": rng.choice(period_bounds),
            "end_period": rng.choice(period_bounds),
            "top_n": rng.choice([None, None, -1, 0, 1, 2, 3, 8, 2**31 - 1]),
        }
        for request_id in range(250)
    ]
