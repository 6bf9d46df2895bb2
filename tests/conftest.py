"""Shared fixtures. All people, cards, lots and notes in these tests are synthetic."""

import os
from pathlib import Path

import pytest

from plantlake.config import BROADCAST_BYTES, HOT_GROUP_ROWS
from plantlake.session import build_session
from plantlake.sources import tables
from plantlake.sources.files import HadoopFileSystem
from tests.support import Stopped, make_arrow_table, write_inputs
from tests.workforce_rows import REVISION_DATE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # DST in this time zone skips from midnight to 01:00 on 2026-03-08, which must not affect any result.
        "spark.sql.session.timeZone": "America/Havana",
    }
    session = build_session("plantlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that writes an input directory from a mapping of raw tables to rows."""
    return lambda rows: write_inputs(tmp_path_factory.mktemp("inputs"), rows)


@pytest.fixture
def company(inputs):
    """Return a factory that writes inputs for the given assignments, with employee E1 and each item's first revision."""

    def build(standalone=(), linked=(), intervals=None, more=None):
        item_ids = sorted({row["training_item_id"] for row in (*standalone, *linked)})
        requirements = [
            ("SOP", item_id, REVISION_DATE, interval)
            for item_id, interval in intervals or []
        ]
        defaults = {
            tables.EMPLOYEES: [("E1", "SITE", "Operator")],
            tables.TRAINING_ITEMS: [
                ("SOP", item_id, REVISION_DATE, "1") for item_id in item_ids
            ],
            tables.CERTIFICATIONS: [("CERT", "TITLE", None, requirements)],
        }
        assignments = {
            tables.TRAINING_ASSIGNMENTS: standalone,
            tables.CERTIFICATION_ASSIGNMENTS: linked,
        }
        return inputs({**defaults, **assignments, **(more or {})})

    return build


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-scale code paths by lowering the hot key threshold and disabling broadcasts."""
    configure(
        {
            HOT_GROUP_ROWS: 4,
            BROADCAST_BYTES: -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["ordinary", "huge"])
def either_scale(request):
    """Run a test on both the default and the large-scale code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Make a job fail once, after its n-th transaction has written all files but before it commits."""
    original_create_text = HadoopFileSystem.create_text

    def inject_failure(nth):
        calls = []

        def create_text_or_fail(fs, path, content):
            calls.append(path)
            if len(calls) == nth:
                raise Stopped
            original_create_text(fs, path, content)

        monkeypatch.setattr(HadoopFileSystem, "create_text", create_text_or_fail)

    return inject_failure
