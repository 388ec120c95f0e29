import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from thermaudit.session import apply_recommended_settings

    session = (
        SparkSession.builder.master("local[*]")
        .appName("thermaudit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_settings(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermaudit-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    from support import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from support import data_dir

    return data_dir("odd")


@pytest.fixture(scope="session")
def small_duck(small_dir):
    from support import duck

    return duck(small_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    from support import duck

    return duck(odd_dir)
