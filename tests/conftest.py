import os

import pytest

from boardwatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward tables"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
