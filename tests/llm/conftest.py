from __future__ import annotations

import pytest

from tillworks.operators import skew


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that simulates large tables: no auto-broadcast or coalescing, and a low hot-key threshold."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
