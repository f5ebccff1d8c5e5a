import os

import pytest

from leeway.session import build_session
from leeway.sources.deployment import Deployment
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark():
    # The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
    jvm_options = "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    settings = {"spark.sql.shuffle.partitions": "8", "spark.buffer.pageSize": "1m"}
    session = build_session("leeway tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture
def deployment(tmp_path) -> Deployment:
    return Deployment(str(tmp_path / "deployment"))


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins, so small inputs get the same plans as large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
