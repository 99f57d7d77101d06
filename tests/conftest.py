import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="crashlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="crashlens-test-run-")


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)
