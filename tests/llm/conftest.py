"""Dataset fixture for the classifier tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a 10,000-document dataset, large enough to measure held-out accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
