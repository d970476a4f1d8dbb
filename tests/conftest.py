import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from leadflow.session import local_session

    scratch = tempfile.mkdtemp(prefix="leadflow-test-", dir="/tmp")
    session = local_session("leadflow-tests", cores=4, scratch=scratch, shuffle_partitions=4)
    yield session
    session.stop()
