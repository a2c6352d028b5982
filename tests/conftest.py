from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A time zone with a DST transition in March exposes arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(conf=SparkConf().setAll(settings.items()))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """The ordinary tables, and their copy with extra nulls and repeats where it is present."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("There is no copy of the tables with extra nulls and repeats")
    return str(data_root / request.param)
