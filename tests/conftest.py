import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from chamberflow.session import build_session

    session = build_session("local[4]", app_name="chamberflow-tests", shuffle_partitions=8)
    yield session
    session.stop()
