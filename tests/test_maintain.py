"""Tests for the output and idempotency of the maintenance jobs."""

import json
from datetime import datetime

import pytest

from ladderlens.jobs import maintain, refresh, report
from ladderlens.sources.table import open_fact_table, read_facts
from tests.helpers import (
    assert_rows,
    fact,
    make_facts,
    make_df,
    collect_rows,
    make_snapshot_json,
    write_files,
)


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def make_revision(revision_id, day, data, battles=10, source_file="2024-01_main.json"):
    return {
        "revision_id": revision_id,
        "source_file": source_file,
        "fetched_at": datetime(2024, 2, day),
        "info": {"battles": battles},
        "data": data,
    }


def test_merge_replaces_whole_files_and_recovers_from_crashes(
    spark, target, crash_at_rename
):
    side_fact = fact("Side", source_file="2024-01_side.json")
    open_fact_table(spark, target).append(
        make_facts(spark, fact("Old"), fact("Old"), side_fact, side_fact)
    )
    latest_valid = make_revision(2, 5, {"New": {"raw_count": 5, "moves": {"jab": 1.0}}})
    revision_rows = [
        make_revision(9, 4, {"Earlier": None}),
        make_revision(1, 5, {"LesserId": None}),
        latest_valid,
        latest_valid,
        make_revision(3, 6, {"Unplayed": None}, battles=0),
        make_revision(4, 7, {}, source_file="2024-01_side.json"),
    ]
    revisions = make_df(spark, "snapshot_revisions", revision_rows)

    with crash_at_rename(0):
        maintain.merge_revisions(revisions, target)
    assert read_facts(spark, target).count() == 4
    with crash_at_rename(2):
        maintain.merge_revisions(revisions, target)

    for _ in range(2):
        maintain.merge_revisions(revisions, target)
        assert_rows(
            collect_rows(read_facts(spark, target), "entity", "usage_ratio", "moves"),
            [("New", 0.5, {"jab": 1.0}), ("Side", None, None), ("Side", None, None)],
        )


def test_merge_ignores_stale_revisions_even_after_compaction(spark, source, target):
    def merge(table, *revision_rows):
        maintain.merge_revisions(
            make_df(spark, "snapshot_revisions", list(revision_rows)), table
        )
        return collect_rows(read_facts(spark, table), "entity")

    assert merge(source, make_revision(1, 9, {"Newer": None})) == [("Newer",)]
    assert merge(source, make_revision(2, 1, {"Older": None})) == [("Newer",)]
    maintain.compact(spark, source, target)
    maintain.compact(spark, target, target)
    assert merge(target, make_revision(2, 1, {"Older": None})) == [("Newer",)]
    assert merge(target, make_revision(3, 9, {"GreaterId": None})) == [("GreaterId",)]


def test_refresh_produces_correct_totals_after_two_crashes(
    spark, source, target, tmp_path, crash_at_rename
):
    unchanged_fact = fact("Z", "2020-01", raw_count=7)
    wrong_period_fact = fact("Old", "2023-01", source_file="2024-01_main.json")
    open_fact_table(spark, source).append(
        make_facts(spark, unchanged_fact, unchanged_fact, wrong_period_fact)
    )
    refresh.update_totals(spark, source, target)
    unchanged_files = set(tmp_path.glob("*/period_key=2020-01/*.parquet"))
    files = {
        "2024-01_side.json": make_snapshot_json(A=4),
        "2020-01_main.json": make_snapshot_json(Z=1),
        "x.json": "{",
    }
    folder = write_files(tmp_path / "downloads", files)
    revision_rows = [
        make_revision(day, day, {"A": {"raw_count": day}}) for day in range(1, 7)
    ]

    def run_refresh():
        revisions = make_df(spark, "snapshot_revisions", revision_rows)
        return refresh.refresh(spark, folder, revisions, source, target, merge_runs=2)

    for n_renames in (2, 6):
        with crash_at_rename(n_renames):
            run_refresh()
    for _ in range(2):
        assert_rows(
            run_refresh(), [("2020-01", "Z", 2, 14, None), ("2024-01", "A", 2, 10, 0.5)]
        )
    assert len(read_facts(spark, source).inputFiles()) == 2
    assert len(unchanged_files) == 2 and all(file.exists() for file in unchanged_files)


def test_report_archive_builds_report_and_overwrites_on_rerun(spark, tmp_path):
    teammates = {"Ab": 9, "C-d": 1, "cd": 1, "B": 2, " ": 9, "E": -9}
    entity_data = {
        "A-b": {"Raw count": 4, "Teammates": teammates, "Items": {"orb": 1, "x": "?"}}
    }
    texts = {
        "2024-01_a.json": json.dumps(
            {"info": {"number of battles": 10}, "data": entity_data}
        ),
        "2024-01_b.json": make_snapshot_json(**{"a B": 8, "-": 1, "Uncounted": None}),
        "2024-01_c.json": make_snapshot_json(0, Ab=1),
        "2024-01_d.json": "{",
    }
    archive = make_df(
        spark, "snapshot_files", [{"path": k, "content": v} for k, v in texts.items()]
    )
    facts_path, quarantine_path, report_path = (
        str(tmp_path / name) for name in ("kept", "rejected", "report")
    )
    for _ in range(2):
        result = report.report_archive(
            archive, facts_path, quarantine_path, report_path
        )
    assert_rows(result, [("2024-01", "ab", 12, 30.0, "b", 0.5, None, None)])
    assert_rows(read_facts(spark, facts_path).select("entity"), [("A-b",), ("a B",)])
    assert_rows(
        spark.read.parquet(quarantine_path).select("entity", "reason"),
        [("-", "empty_name"), ("Uncounted", "null_count"), ("Ab", "no_battles")],
    )


def test_compaction_preserves_rows_and_overwrites_on_rerun(spark, awkward_data, target):
    source = f"{awkward_data}/usage_facts.parquet"
    for _ in range(2):
        maintain.compact(spark, source, target)
    assert_rows(read_facts(spark, target), collect_rows(read_facts(spark, source)))


def test_compaction_in_place_leaves_one_file_per_period(spark, target):
    for entity in "ABC":
        open_fact_table(spark, target).append(
            make_facts(spark, fact(entity), fact(entity, "2024-02"))
        )
    assert len(read_facts(spark, target).inputFiles()) == 6
    assert maintain.compact(spark, target, target) == 6
    assert len(read_facts(spark, target).inputFiles()) == 2
    (backup,) = maintain.unused_folders(spark, target)
    assert spark.read.parquet(f"{backup}/old").count() == 6


def test_import_renames_columns_and_widens_numeric_types(spark, source, target):
    facts = make_facts(
        spark, fact("A", raw_count=3, usage_reported=0.5, moves={"jab": 1.5})
    )
    narrow_types = {
        "raw_count": "int",
        "usage_reported": "float",
        "moves": "map<string,float>",
    }
    legacy_facts = facts.withColumns(
        {name: facts[name].cast(dtype) for name, dtype in narrow_types.items()}
    )
    legacy_facts.toDF(*(f"Old_{name}" for name in facts.columns)).write.parquet(source)
    assert maintain.import_table(spark, source, target) == 1
    assert read_facts(spark, target).dtypes == facts.dtypes
    assert_rows(read_facts(spark, target), collect_rows(facts))


def test_deduplication_ignores_map_key_order(spark, source, target):
    maps = [
        {"a": 1.0, "b": None},
        {"b": None, "a": 1.0},
        {"a": 1.0, "b": 0.0},
        {},
        None,
        None,
    ]
    make_facts(
        spark, *(fact("A", moves=moves) for moves in maps), fact("B")
    ).write.parquet(source)
    report = maintain.deduplicate(spark, source, target)
    assert_rows(
        collect_rows(report, "entity", "n_copies", "n_versions"),
        [("A", 2, 4), ("A", 1, 4), ("A", 1, 4), ("A", 2, 4), ("B", 1, 1)],
    )
    expected_maps = [maps[0], maps[2], {}, None, None]
    assert_rows(
        collect_rows(read_facts(spark, target), "moves"),
        [(moves,) for moves in expected_maps],
    )


def test_clean_names_normalises_spelling_and_quarantines_invalid_rows(
    spark, source, target, tmp_path
):
    rows_with_counts = [
        fact(name, raw_count=1) for name in ("A-b", "A-b", "a b", "b", "B", " - ")
    ]
    make_facts(spark, *rows_with_counts, fact("a b"), fact("a b")).write.parquet(source)
    quarantine_path = str(tmp_path / "quarantine")
    maintain.clean_names(spark, source, target, quarantine_path)
    assert_rows(
        read_facts(spark, target).groupBy("entity").count(), [("A-b", 3), ("B", 2)]
    )
    assert_rows(
        collect_rows(spark.read.parquet(quarantine_path), "entity", "reason"),
        [(" - ", "empty_name"), ("a b", "null_count"), ("a b", "null_count")],
    )


def test_quarantine_path_must_differ_from_source(spark, source, target):
    with pytest.raises(ValueError, match="path of its own"):
        maintain.clean_names(spark, source, target, source + "/")


def test_jobs_that_drop_rows_reject_in_place_writes(spark, source, target):
    with pytest.raises(ValueError, match="path of its own"):
        maintain.clean_names(spark, source, source, target)
    with pytest.raises(ValueError, match="path of its own"):
        maintain.deduplicate(spark, source, source)
