"""Shared fixtures for the Spark session, its configuration and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from farepick.operators.skew import GROUP_LIMIT_CONF_KEY
from farepick.session import build_session

# Tests run many short jobs, where the optimising JIT compiler's overhead outweighs its benefit.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limit_groups(set_option: Callable[[str, object], None]) -> Callable[[int], None]:
    """Return a setter for the row count threshold above which a key is treated as skewed."""
    return partial(set_option, GROUP_LIMIT_CONF_KEY)


@pytest.fixture
def no_broadcasts(set_option: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["ordinary", "oversized"])
def both_paths(
    request: pytest.FixtureRequest, limit_groups: Callable[[int], None]
) -> None:
    """Run a test twice: with the default threshold, then treating keys with more than three rows as skewed."""
    if request.param == "oversized":
        limit_groups(3)
