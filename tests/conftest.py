import os

import pytest
from hypothesis import HealthCheck, settings

from forecourt.session import build_session
from forecourt.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables

# Disable Hypothesis timing checks: load from the Spark JVM makes test durations erratic.
settings.register_profile(
    "beside-spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        # Tests run many query plans on tiny tables, so fast compilation matters more than peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        # Use a time zone far from UTC to expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Vancouver",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # SPARK_LOCAL_DIRS overrides spark.local.dir, which is where tests look for shuffle files.
        monkeypatch.setenv("SPARK_LOCAL_DIRS", options["spark.local.dir"])
        # Retry failed tasks, as on a cluster.
        session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
