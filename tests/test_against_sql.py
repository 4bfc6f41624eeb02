"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from pagestrata.catalogue import discover_jobs
from tests.support import assert_same_rows


def _statement(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize("job", list(filter(_statement, discover_jobs().values())))
def test_job_matches_reference_sql(spark, tables, job):
    assert_same_rows(job(spark, tables.path), tables.sql(_statement(job)))
