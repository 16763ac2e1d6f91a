import pytest
from hypothesis import settings

from tests.support.expected import ExpectedResults

# The first call into Arrow loads its libraries, which can take longer than the default deadline.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture
def expected(folder):
    """Use a separate connection per test so other tests' results cannot shadow the `labels` table."""
    return ExpectedResults(folder)
