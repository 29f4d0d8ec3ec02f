import pytest

from changeflow.llm.frames import BROADCAST_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        configure(
            {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
