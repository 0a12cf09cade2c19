from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from balcao.session import build_session
from balcao.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_scale_plans(spark) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small scale", "large scale"])
def either_scale(request) -> None:
    if request.param == "large scale":
        request.getfixturevalue("large_scale_plans")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
