import pytest

from ladderlens.llm.__main__ import REPORTS, main
from tests.llm.corpus import read_rows


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in REPORTS)


def test_writes_report_with_one_row_per_document(spark, small_data, tmp_path):
    main(["quality", small_data, str(tmp_path / "verdicts.parquet")])
    output_rows = read_rows(str(tmp_path), "verdicts", "doc_id")
    assert sorted(output_rows) == sorted(read_rows(small_data, "documents", "doc_id"))
