"""Test table storage and scratch space management."""

import re
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from ladderlens.jobs.maintain import compact_fragments
from ladderlens.operators import joins
from ladderlens.plans import dataset
from ladderlens.sources import scratch
from ladderlens.sources.table import Table, TableError, open_fact_table, read_facts
from tests.helpers import assert_rows, fact, make_facts, collect_rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def list_data_files(path):
    return set(Path(path).glob("*/*.parquet"))


def test_period_strings_round_trip_unchanged(spark, path):
    periods = ["2024-01", "", "007", "1e3", "2024-01-15", "other", "a/b=c", "x" * 300]
    periods.append("__HIVE_DEFAULT_PARTITION__")
    facts = make_facts(
        spark, *(fact("A", period, moves={"jab": 1.0}) for period in periods)
    )
    assert open_fact_table(spark, path).append(facts) == len(periods)
    assert read_facts(spark, path).dtypes == facts.dtypes
    assert_rows(read_facts(spark, path), collect_rows(facts))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_append_clusters_rows_into_few_sorted_files(spark, path, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    rows = [fact(f"E{index}", f"2024-0{index % 3 + 1}") for index in range(300)]
    open_fact_table(spark, path).append(make_facts(spark, *rows).repartition(20))
    assert len(list_data_files(path)) <= 10
    for file in list_data_files(path):
        entities = pq.read_table(file)["entity"].to_pylist()
        assert entities == sorted(entities)


def test_large_partition_is_written_by_multiple_tasks(spark, path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB"})
    rows = [fact(f"E{index}", raw_count=index) for index in range(5000)]
    open_fact_table(spark, path).append(make_facts(spark, *rows).repartition(8))
    assert len(list_data_files(path)) >= 4


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_upsert_rewrites_only_affected_partitions(
    spark, path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    table = open_fact_table(spark, path)
    other_source_row = fact("B", "2024-01", source_file="2024-01_side.json")
    wrong_period_row = fact("M", "2023-01", source_file="2024-01_main.json")
    table.append(
        make_facts(
            spark,
            fact("A", "2024-01"),
            other_source_row,
            wrong_period_row,
            fact("C", "2024-02"),
        )
    )
    files_before = list_data_files(path)

    table.upsert(
        make_facts(spark, fact("D", "2024-01"), fact("E", "2024-03")), ["source_file"]
    )

    assert_rows(collect_rows(table.read(), "entity"), [("B",), ("C",), ("D",), ("E",)])
    assert [file.parent.name for file in files_before & list_data_files(path)] == [
        "period_key=2024-02"
    ]


def test_upsert_skips_unaffected_files_and_does_not_shuffle_retained_rows(
    spark, path, monkeypatch
):
    table = open_fact_table(spark, path)
    for ladder in "abc":
        table.append(
            make_facts(
                spark, *(fact("Old", source_file=f"{ladder}{i}") for i in (1, 2))
            )
        )
    files_before = list_data_files(path)
    plans = []
    original_write = Table._write

    def write_spy(self, df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df, folder)

    monkeypatch.setattr(Table, "_write", write_spy)
    assert (
        table.upsert(make_facts(spark, fact("New", source_file="b1")), ["source_file"])
        == 2
    )
    assert len(files_before & list_data_files(path)) == 2
    assert collect_rows(table.read().filter("entity = 'New'"), "source_file") == [
        ("b1",)
    ]
    assert table.read().count() == 6
    assert re.findall(r"- Exchange .*, ([A-Z_]+),", plans[0]) == [
        "REBALANCE_PARTITIONS_BY_COL"
    ]


def test_small_files_compact_to_one_sorted_file_without_shuffle(
    spark, path, monkeypatch, configure
):
    configure({"spark.sql.files.minPartitionNum": "50"})
    rows = [
        fact(name, period, moves={name: 1.0})
        for name in "CAB"
        for period in ("2024-01", "x")
    ]
    for batch in (rows[:2], rows[2:], rows[:2]):
        open_fact_table(spark, path).append(make_facts(spark, *batch))
    plans, original_write = [], Table._write

    def write_spy(self, df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, df, folder)

    monkeypatch.setattr(Table, "_write", write_spy)
    assert compact_fragments(spark, path) == 8
    assert len(plans) == 1 and "Exchange" not in plans[0]
    entities = [
        pq.read_table(file)["entity"].to_pylist() for file in list_data_files(path)
    ]
    assert entities == [list("ABCC")] * 2
    assert_rows(
        read_facts(spark, path), collect_rows(make_facts(spark, *rows, *rows[:2]))
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum") == "50"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_working_copy_shuffles_only_unclustered_rows(spark, tmp_path, monkeypatch):
    month_rows = [
        fact(f"E{index % 700}", moves={"jab": index % 2}) for index in range(1500)
    ]
    late_rows = [fact("Late", "2020-01"), fact("Misnamed", "final")]
    for batch in (month_rows + late_rows, [fact("Alone")]):
        writer = make_facts(spark, *batch).coalesce(1).write.mode("append")
        writer.parquet(dataset.facts_path(str(tmp_path)))
    shuffled_rows = []
    original_clustered = Table._clustered

    def clustered_spy(self, df):
        shuffled_rows.extend(collect_rows(df, "entity"))
        return original_clustered(self, df)

    monkeypatch.setattr(Table, "_clustered", clustered_spy)
    copy_df = read_facts(spark, dataset.create_working_copy(spark, str(tmp_path)))
    assert_rows(shuffled_rows, [("Alone",), ("Late",), ("Misnamed",)])
    assert_rows(copy_df, collect_rows(dataset.facts(spark, str(tmp_path))))


@pytest.mark.parametrize("renames", range(7))
def test_upsert_of_rows_and_metadata_is_atomic_on_crash(
    spark, path, crash_at_rename, renames
):
    retained_row = fact("Kept", source_file="other")
    metadata_df = spark.range(1)
    open_fact_table(spark, path).append(make_facts(spark, fact("Old"), retained_row))
    with crash_at_rename(renames):
        open_fact_table(spark, path).upsert(
            make_facts(spark, fact("New")), ["source_file"], metadata_df
        )
    table = open_fact_table(spark, path)
    assert_rows(
        table.read().select("entity"), [("Kept",), ("New" if renames else "Old",)]
    )
    assert table.notes(metadata_df.schema).count() == bool(renames)


def test_external_readers_see_same_rows_after_rewrite(spark, path):
    table = open_fact_table(spark, path)
    table.append(make_facts(spark, fact("A"), fact("B", "final")))
    table.upsert(make_facts(spark, fact("C")), ["source_file"])
    expected = [("B", "final"), ("C", "2024-01")]
    assert_rows(collect_rows(spark.read.parquet(path), "entity", "period"), expected)
    assert_rows(
        duckdb.sql(f"SELECT entity, period FROM '{path}/*/*.parquet'").fetchall(),
        expected,
    )


@pytest.mark.parametrize("renames", range(7))
def test_replace_recovers_from_crash_without_data_loss(
    spark, path, crash_at_rename, renames
):
    old_df = make_facts(spark, fact("A", "2024-01"), fact("B", "2024-02"))
    new_df = make_facts(spark, fact("C", "2024-02"), fact("D", "2024-03"))
    open_fact_table(spark, path).append(old_df)
    with crash_at_rename(renames):
        open_fact_table(spark, path).replace(new_df)
    if renames:
        with pytest.raises(TableError, match="being rewritten"):
            read_facts(spark, path)
    assert_rows(
        open_fact_table(spark, path).read(), collect_rows(new_df if renames else old_df)
    )


def test_replace_is_not_committed_on_row_count_mismatch(spark, path):
    table = open_fact_table(spark, path)
    table.append(make_facts(spark, fact("A")))
    with pytest.raises(TableError, match="instead of 2"):
        table.replace(make_facts(spark, fact("B")), expected_rows=2)
    assert collect_rows(read_facts(spark, path), "entity") == [("A",)]


def test_unpartitioned_parquet_is_read_only(spark, path):
    facts = make_facts(spark, fact("A"))
    facts.write.parquet(path)
    with pytest.raises(TableError, match="holds other files"):
        open_fact_table(spark, path).append(facts)
    assert_rows(read_facts(spark, path), collect_rows(facts))


def test_reading_missing_path_raises_file_not_found(spark, path):
    with pytest.raises(FileNotFoundError):
        read_facts(spark, path)


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.get_scratch_root(spark).removeprefix("file:") in file


def test_iteration_materializer_deletes_old_iterations(spark):
    materializer, df, files = (
        scratch.IterationMaterializer(keep=2),
        spark.range(3, numPartitions=1),
        [],
    )
    for _ in range(4):
        df = materializer.store(df)
        files += df.inputFiles()
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [0, 0, 1, 1]


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    input_df = scratch.materialize(spark.range(3, numPartitions=1))
    files = []

    def compute_result():
        intermediate_df = scratch.materialize(input_df)
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        scratch.materialize_with_cleanup(compute_result).count()
        == input_df.count()
        == 3
    )
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [False]


def test_cached_dataframe_is_unpersisted_on_context_exit(spark):
    with scratch.cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_warns_when_cluster_checkpoint_dir_may_be_local():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "file:/mnt/work"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.warns(UserWarning, match="all machines share"):
        scratch.get_scratch_root(session)
