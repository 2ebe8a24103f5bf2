from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample shop datasets."""
    return Path(os.environ["TEST_DATA_DIR"])
