"""Fixtures for the corpus operators."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    """Return the path of the 1,000-document sample dataset."""
    return data_root / "sf0.01"
