"""Test that streaming jobs give consistent results across input orders, batching and restarts."""

import random
from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pytest import approx

from pagestrata.plans.links_sql import READ_LINK_FILES
from pagestrata.schemas import PAGE_FIELDS
from pagestrata.sources.stores import KeyedTable
from pagestrata.streaming import (
    collection,
    collection_sql,
    features,
    features_sql,
    fetch_log,
    fetch_log_sql,
)
from tests import odd_rows, plain_pages
from tests import plain_clusters as plain
from tests.support import (
    Tables,
    assert_same_rows,
    only,
    collect_records,
    report,
    stopping_at,
)


@pytest.fixture
def interrupted(spark, tmp_path, out) -> Callable[..., DataFrame]:
    """Run a job on randomly ordered input, one file per micro-batch.

    Simulates crashes before and after a write commits.
    """

    def run(
        job: Callable[..., DataFrame], source: str, fail_at: str | None = None
    ) -> DataFrame:
        rows = random.Random(0).sample(
            odd_rows.EDGE_CASE_TABLES[source], len(odd_rows.EDGE_CASE_TABLES[source])
        )
        inputs = Tables.create(
            tmp_path / "tables", **{**odd_rows.EDGE_CASE_TABLES, source: rows[0::3]}
        )
        inputs.add(source, rows[1::3])
        if fail_at:
            with stopping_at(fail_at):
                job(spark, inputs.path, out)
        job(spark, inputs.path, out)
        # Delete the checkpoint commit file so the last batch is replayed, as it is after a crash.
        for commit in [
            *tmp_path.glob("out/*/commits/1"),
            *tmp_path.glob("out/*/commits/.1.crc"),
        ]:
            commit.unlink()
        inputs.add(source, rows[2::3])
        job(spark, inputs.path, out)
        return job(spark, inputs.path, out)

    spark.conf.set("spark.pagestrata.filesPerBatch", "1")
    yield run
    spark.conf.unset("spark.pagestrata.filesPerBatch")


def _latest_valid_pages(tables: Tables) -> list[dict]:
    pages = tables.rows("article_pages")
    valid_pages = [page for page in pages if plain_pages.status(page["html"]) == "ok"]
    columns = ("url_hash", "url", "page_id", "scraped_at", *PAGE_FIELDS)
    latest_pages = plain_pages.current(valid_pages).values()
    return [
        only(page | plain_pages.document(page, None), *columns) for page in latest_pages
    ]


def _assert_new_links(result: DataFrame, tables: Tables) -> None:
    excluded_urls = {link["url"] for link in tables.rows("link_store")} | {None, ""}
    links = {
        (row["url"], row["file_id"], row["title"])
        for row in tables.sql(READ_LINK_FILES)
    }
    rows = result.collect()
    assert sorted(row.url for row in rows) == sorted(
        {url for url, _, _ in links} - excluded_urls
    )
    assert {(row.url, row.file_id, row.title) for row in rows} <= links
    assert all(row.url_hash == odd_rows.md5(row.url) for row in rows)


def _assert_centres_track_data(result: DataFrame, tables: Tables) -> None:
    stored = plain.feature_matrix(plain.stored_articles(tables))
    documents = plain.feature_matrix(plain.articles(tables.rows("scraped_features")))
    saved_centres = [
        row for row in tables.rows("model_centres") if row["model_name"] == "current"
    ]
    saved_centres.sort(key=lambda row: row["cluster_no"])
    rows = collect_records(result.orderBy("cluster"))
    sizes = np.array([row["n"] for row in rows])
    centres = plain.feature_matrix(rows)

    def compute_inertia(centres: np.ndarray) -> float:
        scaled = (plain.standardise(values, stored) for values in (documents, centres))
        return plain.nearest(*scaled)[1].sum()

    assert [row["cluster"] for row in rows] == [
        row["cluster_no"] for row in saved_centres
    ]
    assert sizes.sum() == len(documents)
    assert sizes @ centres == approx(documents.sum(axis=0))
    assert (centres == plain.feature_matrix(saved_centres))[sizes == 0].all()
    assert compute_inertia(centres) <= 1.05 * compute_inertia(
        plain.feature_matrix(saved_centres)
    )


def test_keeps_latest_valid_pages(spark, tables):
    result = collection.stream_pages_to_features(spark, tables.path)
    assert_same_rows(result, _latest_valid_pages(tables))


def test_new_links(spark, tables):
    _assert_new_links(collection.stream_new_links(spark, tables.path), tables)


def test_streaming_kmeans_updates_centres(spark, tables):
    _assert_centres_track_data(
        features.stream_kmeans_update(spark, tables.path), tables
    )


def test_page_extraction_recovers_after_restart(spark, interrupted, odd, out):
    job = collection.stream_pages_to_features
    result = interrupted(job, "article_pages", "latest_pages/_000002")
    assert_same_rows(result, _latest_valid_pages(odd))
    failures = KeyedTable(
        spark, f"{out}/failed_pages", {"page_id": "bigint"}, ["page_id"]
    )
    assert sorted(row.page_id for row in failures.read().collect()) == [3, 5, 9, 12]


def test_document_upsert_recovers_after_restart(interrupted, odd, out):
    job = collection.stream_upsert_documents
    result = interrupted(job, "scraped_features", "feature_store/_000003")
    assert_same_rows(result, odd.sql(collection_sql.STREAM_UPSERT_DOCUMENTS))
    assert report(out, "refused") == {"documents": 2}


def test_link_queue_recovers_after_restart(interrupted, odd):
    _assert_new_links(
        interrupted(collection.stream_new_links, "link_files", "_000001"), odd
    )


def test_run_counters_recover_after_restart(interrupted, odd):
    result = interrupted(
        fetch_log.stream_run_counters, "fetch_attempts", "run_counters/_000002"
    )
    assert_same_rows(result, odd.sql(fetch_log_sql.STREAM_RUN_COUNTERS))


def test_hourly_rates_recover_after_restart(interrupted, odd):
    result = interrupted(
        fetch_log.stream_hourly_rates, "fetch_attempts", "hourly_rates/_000001"
    )
    assert_same_rows(result, odd.sql(fetch_log_sql.STREAM_HOURLY_RATES))


def test_feature_statistics_recover_after_restart(interrupted, odd):
    result = interrupted(
        features.stream_feature_statistics, "feature_lines", "statistics/_000001"
    )
    assert_same_rows(result, odd.sql(features_sql.STREAM_FEATURE_STATISTICS))


def test_cluster_assignment_recovers_after_restart(interrupted, odd):
    result = interrupted(features.stream_assign_clusters, "scraped_features")
    assert_same_rows(result, odd.sql(features_sql.STREAM_ASSIGN_CLUSTERS))


def test_streaming_kmeans_recovers_after_restart(interrupted, odd):
    result = interrupted(
        features.stream_kmeans_update, "scraped_features", "moving_model/_000003"
    )
    _assert_centres_track_data(result, odd)


def test_scaling_stays_fixed_when_feature_store_grows(spark, tmp_path, odd, out):
    inputs = Tables.create(
        tmp_path / "tables", **{**odd_rows.EDGE_CASE_TABLES, "scraped_features": []}
    )
    features.stream_assign_clusters(spark, inputs.path, out)
    inputs.add(
        "feature_store", [odd_rows.document("huge", 2**30, 1, 1, 1, 1, 1, store_id=-1)]
    )
    inputs.add("scraped_features", odd_rows.EDGE_CASE_TABLES["scraped_features"])
    result = features.stream_assign_clusters(spark, inputs.path, out)
    assert_same_rows(result, odd.sql(features_sql.STREAM_ASSIGN_CLUSTERS))


def test_stream_preserves_session_config_and_stops_its_queries(spark, small):
    original_conf = dict(spark.conf.getAll)
    fetch_log.stream_run_counters(spark, small.path)
    assert dict(spark.conf.getAll) == original_conf
    assert not spark.streams.active
