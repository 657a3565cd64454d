import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelake.session import configure
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData
from tests.awkward_city import generate_edge_case_tables
from tests.support import DATA_DIRS, ZONES, write_tables

JVM_OPTIONS = (
    # On small inputs the JVM's optimizing compiler costs more time than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop starts a process to set the permissions of each file.
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.default.parallelism", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "10")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="module")
def started_cases():
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_cases):
    """Return a function that runs `check(**params)` for a parametrized test case and waits for it to finish.

    The first case submits all selected cases to a thread pool, since a small Spark job uses only one core.
    """
    pool, futures = started_cases

    def run_check(check):
        if request.node.nodeid not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    item.nodeid: pool.submit(check, **item.callspec.params)
                    for item in cases
                }
            )
        futures[request.node.nodeid].result()

    return run_check


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def zones(spark, tmp_path_factory):
    return TripData(
        spark, write_tables(tmp_path_factory.mktemp("zones"), zone_lookup=ZONES)
    ).zones()


@pytest.fixture(scope="session")
def samples():
    if not (test_data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/ and sf0.01/.",
            4,
        )
    return Path(test_data_dir)


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(request):
    return {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name in DATA_DIRS
    }


@pytest.fixture(scope="session", params=DATA_DIRS)
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty source data directories."""
    return request.getfixturevalue(request.param)
