import os

import pytest

from quayside.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(str(tmp_path_factory.mktemp("shared")), cores=4, shuffle_partitions=4, app="quayside-tests")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    """The tables at sf0.01 and the small copy with NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
