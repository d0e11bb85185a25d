"""Tests for loading files from disk. The malformed inputs are synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from ladderlens.jobs.load import (
    FileLoadResult,
    folder_status,
    load_archive,
    load_file,
    load_folder,
)
from ladderlens.operators.inspection import document_summaries
from ladderlens.sources.archive import restore_folder
from ladderlens.sources.folder import read_folder
from ladderlens.sources.table import read_facts
from tests.datasets import EDGE_CASE_PATHS
from tests.helpers import (
    assert_rows,
    executed_plan,
    make_df,
    collect_rows,
    make_snapshot_json,
    write_files,
)

VALID_SNAPSHOT = make_snapshot_json(A=4, B=2)

OUTCOMES = {
    "2024-01_ok.json": (VALID_SNAPSHOT, "ok", 2),
    "2024-01_marked.json": ("\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_SNAPSHOT, "ok", 2),
    "2024-01_extra.json": (
        VALID_SNAPSHOT.replace('"Raw count": 4', '"Peaks": ["x"]'),
        "ok",
        2,
    ),
    "2024-01_array.json": (
        f"[{VALID_SNAPSHOT}, {make_snapshot_json(20, A=4)}]",
        "ok",
        3,
    ),
    "2024-01_zero bytes+.json": ("", "empty", 0),
    "2024-01_blank.json": (" \r\n\t", "empty", 0),
    "2024-01_cut.json": (VALID_SNAPSHOT[:-1], "corrupt", 0),
    "2024-01_page.json": ("<html>Try again later</html>", "corrupt", 0),
    "2024-01_twice.json": (VALID_SNAPSHOT + VALID_SNAPSHOT, "corrupt", 0),
    "2024-01_stray.json": (VALID_SNAPSHOT.replace("4", "4 x"), "corrupt", 0),
    "2024-01_mixed.json": (f"[{VALID_SNAPSHOT}, null]", "corrupt", 0),
    "2024-01_reopened.json": (VALID_SNAPSHOT + ']],"x":[[1', "corrupt", 0),
    "2024-01_closed.json": (VALID_SNAPSHOT + ']],"ended":true} junk', "corrupt", 0),
    "2024-01_entry.json": (VALID_SNAPSHOT + '],"x":[', "corrupt", 0),
    "2024-01_field.json": (VALID_SNAPSHOT + ']},"x":{"y":[', "corrupt", 0),
    "2024-01_early.json": (VALID_SNAPSHOT + "]}} junk", "corrupt", 0),
    "2024-01_late mark.json": (
        VALID_SNAPSHOT + "\N{ZERO WIDTH NO-BREAK SPACE}",
        "corrupt",
        0,
    ),
    "2024-01_only mark.json": ("\N{ZERO WIDTH NO-BREAK SPACE}", "corrupt", 0),
    "2024-01_object.json": ("{}", "no_data", 0),
    "2024-01_list.json": ("[]", "no_data", 0),
    "2024-01_nobody.json": (make_snapshot_json(0), "no_data", 0),
    "2024-01_unplayed.json": (make_snapshot_json(0, A=1), "zero_battles", 0),
    "2024-01_half.json": (
        f"[{make_snapshot_json(0, A=1)}, {VALID_SNAPSHOT}]",
        "zero_battles",
        2,
    ),
    "stats.json": (make_snapshot_json(None, A=2.5), "bad_period", 1),
    "_hidden.json": (VALID_SNAPSHOT, "bad_period", 2),
    "2024-01_fraction.json": (make_snapshot_json(None, A=2.5), "partial", 1),
    "2024-01_text.json": ('{"data": {"A": {"Items": {"orb": "n/a"}}}}', "partial", 1),
    "2024-01_headless.json": (make_snapshot_json(None, A=1), "no_header", 1),
}


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table [1]")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "down loads [1]"


def test_file_statuses_match_loaded_row_counts(spark, folder, table):
    path = write_files(folder, {name: text for name, (text, _, _) in OUTCOMES.items()})
    expected = [
        (name, status, n_rows) for name, (_, status, n_rows) in OUTCOMES.items()
    ]
    assert_rows(folder_status(spark, path), expected)

    assert load_folder(spark, path, table) == sum(n_rows for _, _, n_rows in expected)
    loaded = read_facts(spark, table).groupBy("source_file").count()
    assert_rows(loaded, [(name, n_rows) for name, _, n_rows in expected if n_rows])


def test_summarises_every_array_element(spark, folder):
    invalid_elements = ["null", "5", "[{}]", json.dumps(VALID_SNAPSHOT)]
    texts = {
        f"{index}.json": f"[{VALID_SNAPSHOT}, {element}]"
        for index, element in enumerate(invalid_elements)
    }
    path = write_files(
        folder, texts | {"cut.json": f"[{VALID_SNAPSHOT}, 5", "none.json": "[]"}
    )
    expected = [(name, 10, 2, 6, None) for name in texts]
    expected += [(name, None, None, None, None) for name in (*texts, "cut.json")]
    assert_rows(document_summaries(read_folder(spark, path)), expected)


def test_reads_only_selected_files_without_python_udfs(spark, folder):
    selected = "2024-01_a+b %20.json"
    path = write_files(
        folder, dict.fromkeys([selected, "2024-01_b.json", "_odd.json"], VALID_SNAPSHOT)
    )
    files = read_folder(
        spark, path, lambda names: names.filter(names.source_file == selected)
    )
    # Delete an unselected file so that any task that tries to open it fails.
    (folder / "2024-01_b.json").unlink()
    assert collect_rows(files, "source_file", "content") == [(selected, VALID_SNAPSHOT)]
    assert "Arrow" not in executed_plan(files)


@pytest.mark.parametrize("skip_loaded", [False, True])
def test_loads_only_top_level_json_files(spark, folder, table, skip_loaded):
    path = write_files(folder, dict.fromkeys(EDGE_CASE_PATHS, make_snapshot_json(A=1)))
    load_folder(spark, path, table, skip_loaded=skip_loaded)
    snapshots = [
        name for name in EDGE_CASE_PATHS if name.endswith(".json") and "/" not in name
    ]
    expected = [(name, name.split("_")[0]) for name in snapshots]
    assert_rows(
        collect_rows(read_facts(spark, table), "source_file", "period"), expected
    )


def test_type_mismatches_become_null_without_affecting_other_fields(
    spark, folder, table
):
    text = """[
        {"info": {"number of battles": 4},
         "data": {"A": {"Raw count": 2.5, "Items": {"a": 1, "b": "n/a"}, "Moves": {"c": null}},
                  "B": null}},
        {"data": {"C": {"Raw count": 3000000000}}, "info": {"number of battles": 6000000000}}]"""
    load_folder(spark, write_files(folder, {"2024-01_a.json": text}), table)
    assert_rows(
        collect_rows(
            read_facts(spark, table),
            "entity",
            "raw_count",
            "usage_ratio",
            "items",
            "moves",
        ),
        [
            ("A", None, None, None, {"c": None}),
            ("B", None, None, None, None),
            ("C", 3_000_000_000, 0.5, None, None),
        ],
    )


def test_reload_duplicates_rows_unless_skip_loaded_is_set(spark, folder, table):
    path = write_files(folder, {"2024-01_a.json": make_snapshot_json(A=1)})
    assert [load_folder(spark, path, table) for _ in range(2)] == [1, 1]

    write_files(
        folder,
        {
            "2024-01_a.json": make_snapshot_json(A=9),
            "2024-01_b.json": make_snapshot_json(B=2),
        },
    )
    assert [load_folder(spark, path, table, skip_loaded=True) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(collect_rows(read_facts(spark, table), "raw_count"), [(1,), (1,), (2,)])


def test_load_report_excludes_skipped_files(spark, folder, table, tmp_path):
    load_folder(spark, write_files(folder, {"2024-01_a.json": VALID_SNAPSHOT}), table)
    path = write_files(folder, {"2024-01_b.json": VALID_SNAPSHOT, "2024-01_c.json": ""})
    report_path = str(tmp_path / "report")
    assert (
        load_folder(spark, path, table, skip_loaded=True, report_path=report_path) == 2
    )
    outcomes = spark.read.parquet(report_path).drop("checked_at")
    assert_rows(outcomes, [("2024-01_b.json", "ok", 2), ("2024-01_c.json", "empty", 0)])


def test_load_resumes_after_interrupted_commit(spark, folder, table, tmp_path):
    path = write_files(
        folder, {f"2024-0{month}_a.json": VALID_SNAPSHOT for month in (1, 2, 3)}
    )
    assert load_folder(spark, path, table, end="2024-01") == 2

    # Simulate a killed job: completed task output that was never committed to the table.
    load_folder(spark, path, str(tmp_path / "output"), start="2024-02", end="2024-02")
    shutil.copytree(
        tmp_path / "output", Path(table, "_temporary/0/task_20240101_0001_m_000000")
    )
    assert read_facts(spark, table).count() == 2

    assert load_folder(spark, path, table, skip_loaded=True) == 4
    assert read_facts(spark, table).count() == 6


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_snapshots_are_not_split_across_parquet_files(
    spark, folder, tmp_path, configure, adaptive
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.files.maxRecordsPerFile": "10",
        }
    )
    text = make_snapshot_json(**{f"E{index}": index for index in range(200)})
    path = write_files(folder, {f"2024-01_{ladder}.json": text for ladder in range(12)})
    load_folder(spark, path, str(tmp_path / "facts"))
    facts = spark.read.parquet(str(tmp_path / "facts"))
    assert len(facts.inputFiles()) > 1
    assert facts.select("source_file", "_metadata.file_path").distinct().count() == 12


def test_load_file_returns_status_and_row_count(spark, folder, table):
    write_files(
        folder,
        {
            "2024-01_a [1].json": VALID_SNAPSHOT,
            "2024-01_b.json": "",
            "2024-01_c.json": "{",
        },
    )
    assert [
        load_file(spark, str(file), table) for file in sorted(folder.iterdir())
    ] == [
        FileLoadResult("2024-01_a [1].json", "ok", 2),
        FileLoadResult("2024-01_b.json", "empty", 0),
        FileLoadResult("2024-01_c.json", "corrupt", 0),
    ]
    assert read_facts(spark, table).count() == 2


def test_missing_input_raises(spark, folder, table):
    with pytest.raises(ValueError, match="required"):
        load_file(spark, "", table)
    with pytest.raises(FileNotFoundError):
        load_file(spark, str(folder / "2024-01_a.json"), table)
    with pytest.raises(AnalysisException):
        load_folder(spark, str(folder), table)


def make_archive(spark, contents):
    metadata = {"modified_at": datetime(2024, 1, 1)}
    rows = [
        metadata | {"path": path, "content": text} for path, text in contents.items()
    ]
    return make_df(spark, "snapshot_files", rows)


def test_archive_load_matches_folder_load(spark, folder, table, tmp_path):
    contents = {name: text for name, (text, _, _) in OUTCOMES.items()} | {
        "older/a.json": VALID_SNAPSHOT
    }
    n_rows = load_folder(spark, write_files(folder, contents), table)
    archive, archive_target = make_archive(spark, contents), str(
        tmp_path / "from archive"
    )
    assert [
        load_archive(archive, archive_target, skip_loaded=True) for _ in range(2)
    ] == [n_rows, 0]
    assert_rows(
        read_facts(spark, archive_target), collect_rows(read_facts(spark, table))
    )


def test_restore_preserves_exact_file_contents(spark, folder):
    contents = {path: f"é\r\n{path}" for path in EDGE_CASE_PATHS} | {
        "none.json": "",
        "packed.gz": "x",
    }
    assert restore_folder(make_archive(spark, contents), str(folder)) == len(contents)
    files = (file for file in folder.rglob("*") if file.is_file())
    assert {
        str(file.relative_to(folder)): file.read_bytes().decode() for file in files
    } == contents


def test_restore_rejects_path_traversal(spark, folder):
    with pytest.raises(PythonException, match="leads out of the folder"):
        restore_folder(make_archive(spark, {"../escaped.json": "{}"}), str(folder))
    assert not (folder.parent / "escaped.json").exists()


def test_restore_does_not_overwrite_existing_files(spark, folder):
    write_files(folder, {"a.json": "mine"})
    restore_folder(make_archive(spark, {"a.json": "archived"}), str(folder))
    assert (folder / "a.json").read_text() == "mine"
