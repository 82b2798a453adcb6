import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillroll.session import DEFAULT_CONF


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tillroll-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tillroll-test-")
