import os
from pathlib import Path

import pytest

from finishline.runtime import create_session_builder
from tests import awkward

# Tests run many queries on small inputs, so large memory pages and the JVM's optimising
# JIT compiler are not worth their overhead.
_SMALL_DATA_CONFIG = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a time zone with daylight saving time, which must not affect results."""
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config(map=_SMALL_DATA_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of representative sample tables, large enough for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables made up mostly of invalid or edge-case rows."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(awkward.SCHEMAS, [])
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session configuration until the test ends."""
    original_config = {}

    def override_config(overrides: dict) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_config
    for key, value in original_config.items():
        spark.conf.set(key, value)
