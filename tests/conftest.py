import pytest

from tests.awkward_tables import write_tables
from tests.support import sample_data_dir, start_spark

DEFAULT_DATA = "sf0.001,awkward,empty"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=DEFAULT_DATA,
        help="data sets for the query tests: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data", DEFAULT_DATA).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = start_spark()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return a directory containing all input tables, either sample data or generated test data."""
    if request.param not in ("awkward", "empty"):
        return sample_data_dir(request.param)
    output_dir = tmp_path_factory.mktemp(request.param)
    write_tables(output_dir, empty=request.param == "empty")
    return str(output_dir)


@pytest.fixture
def sink(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "sink")
