from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import odd_dataset
from wattloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "scratch"),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(root / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return odd_dataset.write(
        tmp_path_factory.mktemp("odd"), odd_dataset.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return odd_dataset.write(tmp_path_factory.mktemp("empty"), {})
