import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "payers organizations patients encounters procedures training_lines query_lines runs job_logs data_files"
).split()


def data_dir(*parts: str) -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, *parts)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
