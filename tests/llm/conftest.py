import pytest

from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a sample dataset with enough labels for training."""
    return sample_data_dir("sf0.01")
