"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tallyhouse.session import build_session
from tests.support import NO_COALESCE_CONF, Shop, configured

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Share compiled code across streams; compilation dominates run time on tiny tables.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with DST exposes any code that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    """Return a ``Shop`` with empty input tables for the test to populate."""
    return Shop(spark, tmp_path)


@pytest.fixture
def many_slices(spark):
    """Disable partition coalescing so that even tiny tables are processed by multiple tasks."""
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def new_shop(spark, tmp_path_factory):
    """Return a factory that creates a new ``Shop`` per call, for tests that need several."""
    return lambda: Shop(spark, tmp_path_factory.mktemp("shop"))
