import contextlib
import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ladderlens.sources.storage import Location
from tests import datasets

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def crash_at_rename(monkeypatch):
    """Return a context manager that injects an OSError after N renames and asserts it propagates."""
    original_move_to = Location.move_to

    @contextlib.contextmanager
    def inject_rename_failure(fail_after):
        rename_counter = itertools.count()

        def move_or_fail(source, target):
            if next(rename_counter) >= fail_after:
                raise OSError("lost the connection")
            original_move_to(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="lost the connection"
        ):
            patch.setattr(Location, "move_to", move_or_fail)
            yield

    return inject_rename_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
