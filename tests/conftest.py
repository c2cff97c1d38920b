import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from eventpipe.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("eventpipe-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, "eventpipe-tests-")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)


def rows(df, *cols):
    """Collected rows as sorted tuples of the given columns (all when none)."""
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
