from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def numbered(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: frame(SCHEMA, *enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return null, empty, duplicate and very long documents, with extra columns to test name collisions."""
    return with_conflicting_columns(frame(SCHEMA, *EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(SCHEMA)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
