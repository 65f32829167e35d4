import os
from pathlib import Path

import pytest

from rollcall import Settings, Workspace, build_session
from rollcall.operators.running import LINES_PER_BLOCK
from tests.samples import SampleExports, copy_with_corruption


@pytest.fixture(scope="session")
def spark():
    """A session with tiny blocks and a non-UTC time zone, to expose dependence on either. Failed tasks retry once."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Planning and compilation dominate the runtime of small jobs; these four settings reduce that overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        LINES_PER_BLOCK: "7",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The directory of sample raw tables, covering one school year for about ten schools."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """A copy of the sample tables with far more corrupt data than typical school exports."""
    return copy_with_corruption(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def exports(tmp_path) -> SampleExports:
    """Empty raw tables for a test to populate with export files."""
    return SampleExports(tmp_path / "exports")


@pytest.fixture
def standing(tmp_path) -> Settings:
    """Settings with a warehouse that persists for the duration of the test."""
    return Settings(warehouse_dir=str(tmp_path / "ware house"))


@pytest.fixture
def work(spark, exports, standing) -> Workspace:
    return Workspace(spark, exports.folder, standing)
