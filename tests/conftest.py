import os

import pytest

from tests.awkward import write_edge_case_data
from tests.support import collect_task_metrics
from tillstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Use eight threads and retry each failed task once.
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture
def measure(spark, tmp_path_factory):
    """Return a function that runs an action and collects per-task input and shuffle metrics."""
    return lambda action: collect_task_metrics(
        spark, tmp_path_factory.mktemp("events"), action
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)
