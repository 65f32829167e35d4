import pytest

from rollcall.llm.frames import BROADCAST_BYTES_KEY


@pytest.fixture
def crowded(spark):
    """A session with broadcast thresholds disabled and only a few rows per Arrow batch."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
