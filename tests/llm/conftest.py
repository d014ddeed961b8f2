import pytest

from tallylake.operators import skew


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, settings):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", -1)
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
