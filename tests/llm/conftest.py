"""Fixtures for the corpus tests."""

import pytest

from closecall.llm import documents


@pytest.fixture
def no_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins to simulate a corpus whose decisions are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(documents, "MAX_BROADCAST_DECISIONS", 0)
