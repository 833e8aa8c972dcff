import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payloom.runtime.session import temporary_settings
from payloom.sources.data_folder import writable_copy
from tests import awkward_data
from tests.support import SMALL_COMPANY, FORCE_SPLIT_CONF, write_inputs

# The tests run many short jobs, for which the JVM's optimizing compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        awkward_data.generate_inputs(seed=1),
        files=3,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["whole", "split"])
def either_plan(request, spark):
    """Run a test with the default query plans, then with the plans for hot keys and large files."""
    with temporary_settings(
        spark, FORCE_SPLIT_CONF if request.param == "split" else {}
    ):
        yield request.param


@pytest.fixture
def company_dir(tmp_path):
    return write_inputs(tmp_path / "company", SMALL_COMPANY, files=2)


@pytest.fixture
def store(spark, company_dir, tmp_path):
    """Create a writable store of ``SMALL_COMPANY`` at a path that needs both URI and glob escaping."""
    return writable_copy(spark, company_dir, str(tmp_path / "pay [1+1] 100%"))
