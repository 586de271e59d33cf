import os

import pytest

from cartlake.session import start_session
from cartlake.storage.lake import Lake
from cartlake.storage.table import Table
from tests.awkward_archive import write_edge_case_archive
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "cartlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 archives."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time job failure just before or just after a given table is published."""

    def inject_failure(table_path, after_publishing=False):
        original_publish = Table._publish

        def publish_or_fail(table, *args):
            if not table.path.endswith(table_path):
                return original_publish(table, *args)
            monkeypatch.setattr(Table, "_publish", original_publish)
            if after_publishing:
                original_publish(table, *args)
            raise Stopped(table_path)

        monkeypatch.setattr(Table, "_publish", publish_or_fail)

    return inject_failure
