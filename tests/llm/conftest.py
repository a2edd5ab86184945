"""Sample corpus fixtures shared by the corpus operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir: Path) -> str:
    """Path to a corpus of 1,000 documents."""
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_corpus_dir(sample_dir: Path) -> str:
    """Path to a corpus of 200 documents."""
    return str(sample_dir / "sf0.001")
