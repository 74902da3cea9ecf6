import logging
import os
from pathlib import Path

import pytest

from orderwake import get_session
from orderwake.queries.common import generate_database_name
from orderwake.sources.warehouse import Warehouse
from tests.builders import write_dataset
from tests.hostile import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(data_root) -> str:
    """Return the path to the dataset with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not (data_root / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no data set named odd")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), generate_database_name())


@pytest.fixture
def reports(caplog) -> pytest.LogCaptureFixture:
    """Capture the jobs' progress logs."""
    caplog.set_level(logging.INFO, logger="orderwake")
    return caplog
