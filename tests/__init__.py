"""Library tests, and the single-machine reference implementations used to verify the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support", "tests.plain_clusters")
