import os
import tempfile

import pytest

from aislewise.session import build_session
from aislewise.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aislewise-test-")
    session = build_session(
        master="local[8]", shuffle_partitions=8,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
           "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="aislewise-run-")


@pytest.fixture(scope="session")
def small(spark, sf001):
    """Tables made from a column list and rows; columns not named are NULL."""

    def build(**tables):
        frames = {}
        for name, (columns, rows) in tables.items():
            schema = spark.read.parquet(f"{sf001}/{name}.parquet").schema
            columns = columns.split()
            full = [tuple(dict(zip(columns, row)).get(f.name) for f in schema) for row in rows]
            frames[name] = spark.createDataFrame(full, schema)
        return Warehouse(spark, sf001, frames=frames)

    return build
