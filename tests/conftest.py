"""One small local session for all tests, and the data folders that they read."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables
from textlens.queries import catalog, streams
from textlens.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def dirty_dir(data_root):
    """The sample tables with nulls, repeated rows and repeated keys, or else the smallest ones."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.001"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Saved detectors, and no other rows at all."""
    detectors = {
        name: rows
        for name, rows in build_edge_case_tables().items()
        if "detector" in name
    }
    return write_tables(spark, tmp_path_factory.mktemp("empty"), **detectors)


@pytest.fixture(scope="module")
def results(request, spark):
    """A future Arrow table for each `(tables, name)` that the module's selected tests ask for.

    On tiny tables a query mostly waits, so several run ahead at once. Streams take turns.
    """

    def run(query, data_dir):
        return query(spark, data_dir).toArrow()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            tables = item.callspec.params["tables"]
            name = item.callspec.params["name"]
            query = catalog()[name]
            pool = stream_pool if query.__module__ == streams.__name__ else batch_pool
            futures[tables, name] = pool.submit(
                run, query, request.getfixturevalue(tables)
            )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)
