"""Tests for the corpus job CLI."""

import pytest

from pagestrata.llm.cli import main
from tests.llm.corpora import collect_by_doc_id, sample_folder, sample_rows


def test_rerun_is_idempotent(spark, out):
    for _ in range(2):
        assert (
            main(["lookup_sharding", "--data", sample_folder("sf0.001"), "--out", out])
            == 0
        )
    result = collect_by_doc_id(spark.read.parquet(f"{out}/lookup_sharding/current"))
    assert result.keys() == {doc["doc_id"] for doc in sample_rows(name="sf0.001")}


def test_rejects_imported_helper_as_job_name(out):
    with pytest.raises(SystemExit):
        main(["read_corpus", "--data", sample_folder(), "--out", out])
