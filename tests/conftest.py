import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from starmart.session import get_session
from starmart.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_INPUT_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset exposes unintended time zone conversions of dates.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def any_dir(request, data_root, odd_dir) -> str:
    """Run a test on the largest sample tables, and on edge-case ones with large-input settings."""
    if request.param == "sample":
        return str(data_root / "sf0.1")
    request.getfixturevalue("as_if_large")
    return odd_dir


@pytest.fixture(params=["sample", "odd"])
def archive_dir(request, data_dir, odd_dir) -> str:
    """Run a test on both the sample and the edge-case workbooks."""
    return data_dir if request.param == "sample" else odd_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    """Run a test on both the small-input and the large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
