"""CLI tests that run in-process against the shared Spark session."""

import pytest

from ladderlens.cli import COMMAND_HANDLERS, main
from tests.helpers import make_snapshot_json, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, code=0):
        assert main([str(arg) for arg in args]) == code
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_command


@pytest.mark.parametrize("command", [[], *([name] for name in COMMAND_HANDLERS)])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0
    assert "usage: ladderlens" in capsys.readouterr().out


def test_load_and_report_end_to_end(run, tmp_path):
    files = {
        "2024-01_a.json": make_snapshot_json(A=4, B=10),
        "2024-02_a.json": make_snapshot_json(A=8),
        "x.json": "",
    }
    input_dir = write_files(tmp_path / "downloads", files)
    table_path = tmp_path / "table"

    assert "|x.json|empty|0|" in run("status", input_dir)
    assert "3rowswritten" in run("load", input_dir, table_path)
    assert "0rowswritten" in run("load", input_dir, table_path, "--skip-loaded")
    assert "|1|A|40.0|" in run("top-usage", table_path, "-n", 1, "--start", "2024-02")

    run(
        "usage-trend",
        table_path,
        "B",
        "Nobody",
        "--output",
        tmp_path / "chart",
        "--format",
        "csv",
    )
    (csv_path,) = (tmp_path / "chart").glob("*.csv")
    assert (
        csv_path.read_text()
        == "entity,period,month,usage_pct\nB,2024-01,2024-01-01,50.0\n"
    )


def test_load_file_reports_ok_empty_or_error_status(run, tmp_path):
    input_dir = write_files(
        tmp_path / "downloads",
        {"2024-01_a.json": make_snapshot_json(A=4), "b.json": ""},
    )
    table_path = tmp_path / "table"
    assert "ok,1rows" in run("load-file", f"{input_dir}/2024-01_a.json", table_path)
    assert "empty,0rows" in run("load-file", f"{input_dir}/b.json", table_path, code=1)
    assert "error:nosuchfile" in run(
        "load-file", f"{input_dir}/c.json", table_path, code=1
    )


def test_load_file_requires_path_argument(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["load-file"])
    assert exc_info.value.code == 2
    assert "required: path" in capsys.readouterr().err
