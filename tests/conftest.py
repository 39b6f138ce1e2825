"""Shared fixtures for Spark sessions, extracts and stores."""

from itertools import count

import pytest

from cartulary import Registry, Store, build_session
from cartulary.operators.primitives.intervals import INTERVALS_PER_KEY_SETTING
from cartulary.operators.primitives.ordered import SLICE_ROWS_SETTING
from cartulary.plans import get_query_catalogue
from cartulary.session import configure
from cartulary.sources.store import RANGE_BYTES_SETTING
from tests.damage import write_corrupted_extract
from tests.support import get_extract_dir, values, write_extract


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session with low size thresholds, so small inputs exercise the code paths for large groups and tables."""
    session = configure(spark.newSession())
    session.conf.set(SLICE_ROWS_SETTING, "20")
    session.conf.set(INTERVALS_PER_KEY_SETTING, "3")
    session.conf.set(RANGE_BYTES_SETTING, "20000")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def damaged_folder(spark, tmp_path_factory):
    return write_corrupted_extract(
        get_extract_dir("sf0.01"), tmp_path_factory.mktemp("damaged")
    )


@pytest.fixture
def new_folder(tmp_path):
    counter = count()
    return lambda: tmp_path / f"folder{next(counter)}"


@pytest.fixture
def registry_of(spark, new_folder):
    """Return a factory that builds a registry from rows."""
    return lambda **tables: Registry.open(spark, write_extract(new_folder(), **tables))


@pytest.fixture
def store_on(spark, new_folder):
    """Return a factory that opens an empty store backed by an extract."""
    return lambda source=None: Store(spark, str(new_folder()), source)


@pytest.fixture
def store_of(store_on, new_folder):
    """Return a factory that opens an empty store backed by an extract built from rows."""
    return lambda **tables: store_on(write_extract(new_folder(), **tables))


@pytest.fixture
def sample_store(store_on):
    return store_on(get_extract_dir("sf0.001"))


@pytest.fixture
def answer(spark, new_folder):
    """Run a catalogue query on tables built from rows and return the given columns (default: all) as sorted tuples."""

    def run_query(name: str, *columns: str, **tables) -> list:
        result = get_query_catalogue()[name](
            spark, write_extract(new_folder(), **tables)
        )
        return values(result, *(columns or result.columns))

    return run_query
