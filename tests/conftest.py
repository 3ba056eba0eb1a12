import pytest

from quotemill.session import build_session
from quotemill.storage.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case source tables to a temporary directory and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    for table, records in awkward.tables().items():
        awkward.write_table(folder, table, records)
    return str(folder)
