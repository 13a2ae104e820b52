import os
import tempfile

import pytest

from worklens.session import build_session

TABLES = [
    "users", "projects", "tasks", "user_changes", "project_changes", "task_changes",
    "login_attempts", "requests", "password_candidates",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="worklens-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
