import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from halfstar.session import build_session
from tests import folders
from tests.support import assert_plan_scales


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("halfstar-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def every_written_plan_scales() -> Iterator[None]:
    """Check that every DataFrame written to Parquet during tests has a scalable query plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_plan_scales(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return folders.write(
        tmp_path_factory.mktemp("awkward"), folders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return folders.write(tmp_path_factory.mktemp("empty"), {})
