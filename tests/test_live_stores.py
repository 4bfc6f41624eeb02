"""Check that read-only jobs load stores from the output directory that other jobs write to."""

import pytest

from pagestrata.catalogue import discover_jobs
from pagestrata.plans import documents
from pagestrata.sources.stores import open_feature_store, open_link_store
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import Tables, assert_same_rows, collect_records

STORE_READER_JOBS = [
    "audit_url_hashes",
    "collection_coverage",
    "describe_features",
    "feature_completeness",
    "first_seen_links",
    "kmeans_farthest_start",
    "link_page_lookup",
    "scale_new_documents",
    "stale_store_documents",
    "unique_key_violations",
    "unseen_listing_links",
    "upsert_batch_counters",
]


@pytest.fixture(scope="module")
def folders(spark, odd, tmp_path_factory) -> tuple[str, str]:
    """Return an input directory with empty stores and an output directory with populated stores."""
    output_dir = str(tmp_path_factory.mktemp("out"))
    open_feature_store(spark, odd.path, output_dir)
    open_link_store(spark, odd.path, output_dir)
    input_tables = {**EDGE_CASE_TABLES, "feature_store": [], "link_store": []}
    return (
        Tables.create(tmp_path_factory.mktemp("emptied"), **input_tables).path,
        output_dir,
    )


@pytest.mark.parametrize("name", STORE_READER_JOBS)
def test_persisted_store_and_input_table_produce_same_result(spark, odd, folders, name):
    expected_df = discover_jobs()[name](spark, odd.path)
    actual_df = discover_jobs()[name](spark, *folders)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, collect_records(expected_df))


def test_upserted_documents_are_visible_to_store_readers(spark, odd, out):
    documents.upsert_feature_documents(spark, odd.path, out)
    violations = documents.unique_key_violations(spark, odd.path, out).collect()
    assert {row.in_store for row in violations if row.url_hash is not None} == {True}
    batches = documents.upsert_batch_counters(spark, odd.path, out).collect()
    assert {batch.saved for batch in batches} == {0}
