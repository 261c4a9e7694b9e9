import os

import pytest


@pytest.fixture(scope="session")
def large_folder(medium_folder: str) -> str:
    return os.path.join(os.path.dirname(medium_folder), "sf0.1")
