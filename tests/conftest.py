import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.marts.store import MartStore
from footfall.operators import lookups
from footfall.session import build_session
from footfall.sources.curated import CuratedTable
from footfall.streaming.runner import StreamRun
from tests import odd_data

pytest.register_assert_rewrite("tests.comparison", "tests.runs")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to check that results are time zone independent.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_dataset(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Simulate large tables: disable broadcasts and coalescing; force filter false positives."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookups, "FILTER_WORDS", 2)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def curated(spark: SparkSession) -> CuratedTable:
    return CuratedTable.in_scratch(spark)


@pytest.fixture
def store(spark: SparkSession) -> MartStore:
    return MartStore.in_scratch(spark)


@pytest.fixture
def run(tmp_path: Path) -> StreamRun:
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"
