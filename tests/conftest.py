import os
from pathlib import Path
from uuid import uuid4

import pytest

from opstally.session import build_session
from opstally.sources.catalog import ViewCatalog
from tests.support import write_tables
from tests.unruly_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Provide the sample dataset and, if available, its variant with more nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("the odd copy of the tables is not provided")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def catalog(spark, tmp_path):
    database = f"views_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/views'")
    return ViewCatalog(spark, database)
