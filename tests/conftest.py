"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from coinloom.operators.joins import BROADCAST_LIMIT_SETTING
from coinloom.operators.ordering import WINDOW_LIMIT_SETTING
from coinloom.schema import TABLE_SCHEMAS
from coinloom.session import build_session
from tests.awkward import awkward_tables
from tests.building import write_tables
from tests.comparing import assert_scalable


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        # A time zone with DST exposes any computation that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Sharing the codegen cache and limiting JIT optimisation speeds up the many short queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    """Return a session that forces large-scale plans: salted joins and split window partitions."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(WINDOW_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session", params=["spark", "large_scale"])
def any_scale(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder with sample data.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables(), files=3)


@pytest.fixture(
    scope="session",
    params=[("spark", "sample_dir"), ("large_scale", "awkward_dir")],
    ids=["sample", "awkward"],
)
def market(request) -> tuple[SparkSession, str]:
    """Return job arguments for the sample data, then for edge-case data with large-scale plans."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with the lookup tables populated and all other tables empty."""
    lookup_tables = ("price_bands", "exchanges", "market_regions")
    tables = {
        name: awkward_tables()[name] if name in lookup_tables else []
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module")
def scalable_writes():
    """Assert that every DataFrame written, including intermediate results, has a scalable plan."""
    original_init = DataFrameWriter.__init__

    def checked_init(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", checked_init)
        yield


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, background):
    """Run ``task(name)`` concurrently for a test's selected cases and return this case's result.

    Jobs on small data spend most of their time waiting on Spark, so overlapping them is much faster.
    """
    pool, futures = background

    def get_result(task):
        if request.node not in futures:
            for item in request.session.items:
                if getattr(item, "function", None) is request.function:
                    futures[item] = pool.submit(task, item.callspec.params["name"])
        return futures.pop(request.node).result()

    return get_result
