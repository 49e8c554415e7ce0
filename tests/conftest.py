from __future__ import annotations

import uuid

import pytest

from doorstep.scratch import SLICE_ROWS_SETTING
from doorstep.session import build_session, setting
from doorstep.sinks.publishing import create_schema
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # The edge-case tables span a DST transition in this time zone, which must not affect results.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("doorstep-tests", "local[*,3]", settings)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def schema(spark, tmp_path_factory):
    """Create a unique schema in the catalog and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_schema(spark, name, str(tmp_path_factory.mktemp("schema")))
    return name


@pytest.fixture
def tiny_slices(spark):
    """Treat every table as large, and any key with more than a few rows as a hot key."""
    with setting(spark, SLICE_ROWS_SETTING, 12):
        yield


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
