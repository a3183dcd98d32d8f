"""Fixtures for the corpus tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))
