"""Fixtures shared by all tests."""

import itertools

import pytest

from shelfspark.session import build_session
from tests.awkward import generate_edge_case_tables, code_lists
from tests.support import write_extract

# On small test data, the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession in a DST time zone. Results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def extract(tmp_path):
    """Return a factory that writes the given rows as an extract, with the default code lists."""
    counter = itertools.count()

    def create_extract(**tables):
        extract_dir = tmp_path / f"extract {next(counter)}"
        return write_extract(extract_dir, **{"code_lists": code_lists(), **tables})

    return create_extract


@pytest.fixture
def out_dir(tmp_path):
    """Return a temporary path for job output."""
    return str(tmp_path / "out put")


@pytest.fixture(scope="session")
def awkward_rows():
    """Return the rows of the edge-case extract, keyed by table name."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows):
    """Write the edge-case extract and return its path."""
    return write_extract(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty extract and return its path."""
    return write_extract(tmp_path_factory.mktemp("empty"))
