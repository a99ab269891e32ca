import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tests.support import CLUSTER_PLAN_CONF


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        # With inputs this small, query planning and codegen dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster_plans(set_conf):
    for key, value in CLUSTER_PLAN_CONF.items():
        set_conf(key, value)


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
