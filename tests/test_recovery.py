"""Test that jobs that write to stores produce the same rows and counts after shuffle data loss."""

import json
from pathlib import Path

import pytest

from pagestrata.plans.documents import insert_absent_documents, upsert_feature_documents
from pagestrata.plans.listings import harvest_category_links
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "job", [harvest_category_links, upsert_feature_documents, insert_absent_documents]
)
def test_rows_and_reports_are_unchanged_after_shuffle_output_loss(
    spark, small, tmp_path, job
):
    def run_job(out_dir: Path):
        rows = sorted(map(repr, job(spark, small.path, str(out_dir)).collect()))
        return rows, {
            file.name: json.loads(file.read_text()) for file in out_dir.glob("*.json")
        }

    expected = run_job(tmp_path / "calm")
    with losing_shuffle_output(spark):
        assert run_job(tmp_path / "disturbed") == expected
