import os

import pytest

from tablewright import settings
from tablewright.session import build_session
from tablewright.sources import local
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks once to mimic cluster behavior.
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: local.from_rows(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Lower all size thresholds so that small inputs exercise the large-table code paths."""
    configure(
        {
            settings.MAX_BROADCAST_BYTES.key: "0",
            settings.MAX_LOCAL_ROWS.key: "3",
            settings.HOT_KEY_ROWS.key: "5",
            settings.MAX_SORTED_VALUES.key: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default thresholds and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(small_data, data_dir)
    return str(data_dir)
