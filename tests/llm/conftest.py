import pytest


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")
