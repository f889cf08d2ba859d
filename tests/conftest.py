import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarmac-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small multi-file tables with edge cases: nulls, duplicates, ties and malformed values."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build(), parts=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table except `model_weights` is empty."""
    tables = {
        name: rows if name == "model_weights" else []
        for name, rows in odd_tables.build().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["true", "false"], ids=["ansi", "no_ansi"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture
def own_shared_folder(tmp_path, monkeypatch):
    """Shared folder isolated from other tests and applications."""
    folder = str(tmp_path / "shared")
    monkeypatch.setattr("tarmac.workspace.shared_folder", lambda _: folder)
    return Path(folder)
