import os
from contextlib import closing
from pathlib import Path

import pytest

from logkiln.operators import skew
from logkiln.session import build_session
from tests.builders import Mounts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # A time zone with a half-hour offset and a March DST change exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shuffled_lookups(monkeypatch):
    """Force lookups to shuffle instead of broadcast, and treat any repeated key as a hot key."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)


@pytest.fixture
def mounts(spark):
    with closing(Mounts(spark)) as mount_table:
        yield mount_table
