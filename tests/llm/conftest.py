"""Hypothesis settings and fixtures for the corpus operator tests."""

import pytest
from hypothesis import settings

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture
def scattered(configure):
    """Shrink Arrow batches and disable partition coalescing so that small groups span batches and partitions."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
