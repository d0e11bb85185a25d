"""Test streaming jobs with late-arriving data, restarts and crashes."""

import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ladderlens.jobs import maintain
from ladderlens.jobs.load import load_folder
from ladderlens.sources.table import Table, open_fact_table, read_facts
from ladderlens.streaming import jobs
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
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run_with_crash(monkeypatch):
    """Fail a query between its table write and checkpoint commit, then restart it."""

    def fail_after_write(write):
        def failing_write(*args, **kwargs):
            write(*args, **kwargs)
            raise OSError("lost the connection")

        return failing_write

    def run(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", fail_after_write(Table.append))
            patch.setattr(Table, "replace", fail_after_write(Table.replace))
            patch.setattr(Table, "upsert", fail_after_write(Table.upsert))
            with pytest.raises(StreamingQueryException, match="lost the connection"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, table, checkpoint, run_with_crash):
    """Append source rows, run a job through a crash and restart, and return its output table."""

    def run(job, schema_name, *rows):
        batch_df = make_df(spark, schema_name, list(rows))
        source_path = str(tmp_path / "feed")
        batch_df.write.mode("append").parquet(source_path)
        run_with_crash(lambda: job(spark, source_path, table, checkpoint))
        return spark.read.parquet(table).drop("bucket")

    return run


def make_revision(revision_id, day, *entities):
    return {
        "revision_id": revision_id,
        "source_file": "2024-01_main.json",
        "fetched_at": datetime(2024, 3, day, 23, 30),
        "data": {entity: {"moves": {"jab": 1.0}} for entity in entities},
    }


def test_files_load_exactly_once_including_late_arrivals(
    spark, tmp_path, table, checkpoint, run_with_crash
):
    initial = ["2024-01_a.json", "2024-01_b [1].json", "2024-02_a.json"]
    folder = write_files(
        tmp_path / "downloads", dict.fromkeys(initial, make_snapshot_json(A=1))
    )
    run_with_crash(
        lambda: jobs.watch_folder(spark, folder, table, checkpoint, files_per_batch=2)
    )

    late = ["2015-01_a.json", "_hidden.json"]
    write_files(
        tmp_path / "downloads",
        dict.fromkeys(late, make_snapshot_json(A=1)) | {"2024-03_a.json": ""},
    )
    os.utime(f"{folder}/2015-01_a.json", (1e9, 1e9))
    jobs.watch_folder(spark, folder, table, checkpoint).awaitTermination()
    loaded = collect_rows(read_facts(spark, table), "source_file")
    assert_rows(loaded, [(name,) for name in initial + late])


def test_watch_folder_continues_from_batch_load_and_feeds_usage_totals(
    spark, tmp_path, table
):
    folder = tmp_path / "downloads"
    totals_path = str(tmp_path / "totals")
    load_folder(
        spark, write_files(folder, {"2024-01_a.json": make_snapshot_json(A=1)}), table
    )
    for name, count in {"2024-01_b.json": 10, "final_a.json": 100}.items():
        write_files(folder, {name: make_snapshot_json(A=count)})
        jobs.watch_folder(
            spark, str(folder), table, str(tmp_path / "watch")
        ).awaitTermination()
        jobs.keep_usage_totals(
            spark, table, totals_path, str(tmp_path / "keep")
        ).awaitTermination()
    assert collect_rows(
        spark.read.parquet(totals_path), "total_count", "last_period"
    ) == [(111, "final")]


def test_watch_folder_ingests_new_files_while_running(
    spark, tmp_path, table, checkpoint
):
    folder = write_files(
        tmp_path / "downloads", {"2024-01_a.part": make_snapshot_json(A=1)}
    )
    query = jobs.watch_folder(
        spark, folder, table, checkpoint, interval="100 milliseconds"
    )
    try:
        os.rename(f"{folder}/2024-01_a.part", f"{folder}/2024-01_a.json")
        # The first call may return based on a file listing that started before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_facts(spark, table).count() == 1


def test_watch_folder_ingests_single_hidden_file_while_running(
    spark, tmp_path, table, checkpoint
):
    folder = write_files(tmp_path / "downloads", {"late.part": make_snapshot_json(A=1)})
    query = jobs.watch_folder(
        spark, folder, table, checkpoint, interval="200 milliseconds"
    )
    try:
        os.rename(f"{folder}/late.part", f"{folder}/_late.json")
        deadline = time.monotonic() + 120
        while not os.path.exists(f"{table}/_SUCCESS") and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    assert collect_rows(read_facts(spark, table), "source_file") == [("_late.json",)]


@pytest.mark.parametrize(
    ("job", "columns", "compacted", "merged"),
    [
        (jobs.keep_usage_totals, ("entity", "n_rows"), ("A", 1), ("B", 1)),
        (
            jobs.keep_move_histories,
            ("move", "total_weight"),
            ("kick", 5.0),
            ("jab", 1.0),
        ),
    ],
)
def test_totals_remain_correct_after_fact_table_rewrite(
    spark, tmp_path, table, checkpoint, job, columns, compacted, merged
):
    def refresh_totals():
        job(spark, table, str(tmp_path / "totals"), checkpoint).awaitTermination()
        return collect_rows(spark.read.parquet(str(tmp_path / "totals")), *columns)

    open_fact_table(spark, table).append(
        make_facts(spark, fact("A", moves={"kick": 5.0}))
    )
    assert refresh_totals() == [compacted]
    maintain.compact(spark, table, table)
    assert refresh_totals() == [compacted]
    maintain.merge_revisions(
        make_df(spark, "snapshot_revisions", [make_revision(1, 1, "B")]), table
    )
    assert refresh_totals() == [merged]


def test_active_query_fails_on_rewrite_without_double_counting(
    spark, tmp_path, table, checkpoint
):
    open_fact_table(spark, table).append(make_facts(spark, fact("A", raw_count=5)))
    totals_path = str(tmp_path / "totals")
    query = jobs.keep_usage_totals(
        spark, table, totals_path, checkpoint, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        maintain.compact(spark, table, table)
        with pytest.raises(StreamingQueryException, match="rewritten"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert collect_rows(spark.read.parquet(totals_path), "total_count") == [(5,)]


def test_older_revision_does_not_overwrite_newer_revision(deliver):
    def ingest_revisions(*revisions):
        latest_df = deliver(
            jobs.keep_newest_revisions, "snapshot_revisions", *revisions
        )
        return collect_rows(latest_df, "entity", "revision_id", "moves")

    assert len(ingest_revisions(make_revision(5, 2, "A", "B"))) == 2
    assert ingest_revisions(make_revision(1, 3, "C"), make_revision(7, 4)) == [
        ("C", 1, {"jab": 1.0})
    ]
    assert ingest_revisions(make_revision(9, 1, "D"), make_revision(1, 3, "C")) == [
        ("C", 1, {"jab": 1.0})
    ]


def test_usage_totals_are_current_after_each_batch(deliver):
    rows = fact("A", raw_count=3, usage_ratio=0.5), fact("B")
    assert deliver(jobs.keep_usage_totals, "usage_facts", *rows).count() == 2
    totals = deliver(
        jobs.keep_usage_totals, "usage_facts", fact("A", "2015-01", usage_ratio=1.0)
    )
    assert_rows(
        totals,
        [
            ("A", 2, 3, 0.75, "2015-01", "2024-01"),
            ("B", 1, None, None, "2024-01", "2024-01"),
        ],
    )


def test_late_arriving_facts_update_past_months(deliver):
    rows = fact("A", "2015-01", moves={"jab": None}), fact(
        "A", "2024-01", moves={"jab": 1.0}
    )
    deliver(jobs.keep_move_histories, "usage_facts", *rows)
    late_fact = fact("B", "2015-01", moves={"jab": 2})
    history = deliver(jobs.keep_move_histories, "usage_facts", late_fact)
    assert_rows(history, [("jab", "2015-01", 2, 2.0), ("jab", "2024-01", 1, 1.0)])


def test_daily_fetch_counts_deduplicate_and_ignore_session_time_zone(
    deliver, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    schema_name = "snapshot_revisions"
    deliver(
        jobs.keep_fetches_per_day,
        schema_name,
        make_revision(1, 1, "A", "B"),
        make_revision(2, 30, "A"),
    )
    daily_df = deliver(
        jobs.keep_fetches_per_day,
        schema_name,
        make_revision(1, 1, "A", "B"),
        make_revision(3, 1),
    )
    assert_rows(
        daily_df, [(date(2024, 3, 1), 2, 2, 1, 2), (date(2024, 3, 30), 1, 1, 0, 1)]
    )
