"""Fuzz tests comparing decoding with Python's JSON parser on randomly corrupted synthetic snapshots."""

import json
import random

import pyarrow as pa
import pytest

from ladderlens.operators.documents import to_facts
from ladderlens.operators.inspection import file_statuses
from ladderlens.schemas import BATTLES_FIELD, ENTITY_FIELDS, MAP_COLUMNS, STAT_COLUMNS
from ladderlens.sources.snapshots import read_documents
from tests.helpers import collect_rows

UNEXPECTED_VALUES = [
    None,
    True,
    0,
    -3,
    2.5,
    2**63,
    "",
    "7",
    "NaN",
    [],
    [1, {"a": 2}],
    {},
    {"data": {"a": 1}},
]


def random_snapshot(rng):
    def maybe_corrupt(value):
        return rng.choice(UNEXPECTED_VALUES) if rng.random() < 0.04 else value

    def sample_fields(fields):
        names = rng.sample(
            list(fields), max(len(fields) - rng.choice([0, 0, 0, 1, 2]), 0)
        )
        return maybe_corrupt({name: fields[name] for name in names})

    def make_stats():
        weights = {key: maybe_corrupt(rng.randrange(8) / 2) for key in ("", 'é"}', "b")}
        map_field = ENTITY_FIELDS[rng.choice(MAP_COLUMNS)]
        fields = {
            "Raw count": maybe_corrupt(5),
            "Usage": maybe_corrupt(0.5),
            "usage": rng.choice(UNEXPECTED_VALUES),
        }
        return sample_fields(
            fields
            | {
                map_field: sample_fields(weights),
                "Moves": sample_fields({"jab": maybe_corrupt(1)}),
            }
        )

    def make_document():
        header = sample_fields(
            {BATTLES_FIELD: maybe_corrupt(10), "cutoff": rng.choice(UNEXPECTED_VALUES)}
        )
        return sample_fields(
            {
                "info": header,
                "data": sample_fields({"A": make_stats(), "B": make_stats()}),
                "x": [1],
            }
        )

    payload = (
        [make_document(), make_document()] if rng.random() < 0.3 else make_document()
    )
    text = json.dumps(payload, indent=rng.choice([None, 1]))
    if rng.random() < 0.3:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[],:"x0'])
            + text[offset + rng.choice([0, 1, 9999]) :]
        )
    return text


def decode(text):
    """Return a file's expected status and facts using a pure-Python reference implementation."""
    if not text.strip():
        return "empty", []
    try:
        payload = json.loads(text)
    except ValueError:
        return "corrupt", []
    documents = payload if isinstance(payload, list) else [payload]
    if not all(isinstance(document, dict) for document in documents):
        return "corrupt", []
    statuses, facts, n_entities = set(), [], 0

    def validate(value, is_valid):
        if value is None or is_valid(value):
            return value
        statuses.add("partial")
        return None

    def is_int64(value):
        return type(value) is int and -(2**63) <= value < 2**63

    def is_number(value):
        return type(value) in (int, float)

    def is_object(value):
        return isinstance(value, dict)

    def make_map_validator(is_valid):
        return lambda value: is_object(value) and all(
            v is None or is_valid(v) for v in value.values()
        )

    validators = [
        is_int64,
        is_number,
        *[make_map_validator(is_number)] * len(MAP_COLUMNS),
    ]
    for document in documents:
        header = validate(document.get("info"), is_object) or {}
        battles = validate(header.get(BATTLES_FIELD), is_int64)
        statuses.add({0: "zero_battles", None: "no_header"}.get(battles, "ok"))
        for entity, stats in (
            validate(document.get("data"), make_map_validator(is_object)) or {}
        ).items():
            values = [(stats or {}).get(field) for field in ENTITY_FIELDS.values()]
            fact = (entity, *map(validate, values, validators))
            facts += [fact] if battles != 0 else []
            n_entities += 1
    worst_status = min(
        statuses, key=["zero_battles", "partial", "no_header", "ok"].index, default=None
    )
    return worst_status if n_entities else "no_data", facts


@pytest.mark.parametrize("seed", range(2))
def test_statuses_and_facts_match_reference_on_fuzzed_snapshots(spark, seed):
    rng = random.Random(seed)
    contents = {f"2024-01_{index}.json": random_snapshot(rng) for index in range(3000)}
    files = spark.createDataFrame(
        pa.table({"source_file": [*contents], "content": [*contents.values()]})
    )

    actual = {
        name: (status, []) for name, status, _ in collect_rows(file_statuses(files))
    }
    facts = to_facts(read_documents(files))
    for name, *fact in collect_rows(facts, "source_file", "entity", *STAT_COLUMNS):
        actual[name][1].append(tuple(fact))
    for name in sorted(contents, key=lambda name: len(contents[name])):
        assert actual[name] == decode(contents[name]), contents[name]
