"""Fixtures that exercise large-table execution paths on small tables."""

import pytest

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that every shuffle runs on multiple tasks."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)
