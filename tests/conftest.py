import os

import pytest

from stratum import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df, cols=None):
    """Rows as sorted tuples, for order-insensitive comparison."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_order_key)


def _order_key(t):
    return [(v is None, type(v).__name__, v if v is not None else 0) for v in t]
