"""Tests for the corpus jobs: parity with reference SQL, empty inputs and physical plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from pagestrata.llm import jobs, jobs_sql
from tests.llm.corpora import sample_folder
from tests.support import assert_same_rows

JOBS = [
    jobs.substring_dedup,
    jobs.secret_scan,
    jobs.compression_quality,
    jobs.source_mixing,
    jobs.warc_round_trip,
    jobs.benchmark_decontamination,
    jobs.token_counts,
    jobs.minhash_near_dedup,
    jobs.language_id,
    jobs.lookup_sharding,
]


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.warc_round_trip, jobs.minhash_near_dedup]
)
def test_job_matches_reference_sql(spark, job):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(
                name, pq.read_table(f"{sample_folder()}/{name}.parquet")
            )
        sql_result = connection.sql(getattr(jobs_sql, job.__name__.upper()))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(job(spark, sample_folder()), expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("documents", "pages", "benchmark"):
        schema = pq.read_schema(f"{sample_folder()}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [jobs.secret_scan, jobs.lookup_sharding])
def test_native_job_plans_have_no_python_operators(spark, job):
    plan = (
        job(spark, sample_folder("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)
