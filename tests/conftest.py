import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    INPUT_TABLES,
    LOCAL_SETTINGS,
    settings,
    write_tables,
)
from tests.messy import generate_messy_tables
from venueloom.session import build_session
from venueloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", LOCAL_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in INPUT_TABLES}
    )


@pytest.fixture(params=["sample", "messy"])
def tables(request) -> str:
    """Provide the sample tables with local settings, then the messy ones with cluster-like ones."""
    if request.param == "messy":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def stopped_before(monkeypatch) -> Callable:
    """Return a context manager that injects a failure just before the nth write to a table.

    The job inside the block must raise the injected error.
    """

    @contextmanager
    def inject_write_failure(target_table: str, nth: int = 1) -> Iterator[None]:
        original_write = Warehouse._write
        write_attempts = []

        def failing_write(self, table, *args):
            write_attempts.append(table)
            if table == target_table and write_attempts.count(table) == nth:
                raise RuntimeError("stopped by the test")
            return original_write(self, table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "_write", failing_write)
            yield

    return inject_write_failure
