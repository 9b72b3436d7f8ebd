import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillbook.session import create_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a half-hour UTC offset and DST; results must not depend on the zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    return create_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    with session_settings(spark, shops.LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **shops.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_raw_tables(tmp_path_factory.mktemp("empty"))
