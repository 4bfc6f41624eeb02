"""Test the collection job and its steps against a sequential reference harvest and scrape."""

import pytest

from pagestrata.plans import collection
from pagestrata.plans.clustering import collect_and_cluster
from pagestrata.plans.documents import export_feature_store
from pagestrata.plans.links_sql import READ_LINK_FILES
from pagestrata.schemas import DOCUMENT_COLUMNS, FEATURES, PAGE_FIELDS
from pagestrata.sources.stores import (
    open_feature_store,
    open_link_store,
    with_integer_features,
)
from tests import plain_clusters
from tests import plain_pages as plain
from tests.odd_rows import EDGE_CASE_TABLES, md5
from tests.support import (
    Tables,
    assert_same_rows,
    exported_objects,
    only,
    collect_records,
    report,
    stopping_at,
)


def _stored_documents(tables) -> list[dict]:
    return [only(row, *DOCUMENT_COLUMNS) for row in tables.rows("feature_store")]


def _harvested_links(tables) -> list[dict]:
    return [
        link for _, _, links in plain.run_harvests(tables).values() for link in links
    ]


def _scraped_documents(tables) -> list[dict]:
    pages = plain.loaded_pages(tables.rows("article_pages"))
    titles = {link["url"]: link["title"] for link in _harvested_links(tables)}
    return [
        plain.document(pages[url], title)
        for url, title in titles.items()
        if url in pages
    ]


def _upserted_documents(tables) -> list[dict]:
    return list(
        {
            row["url_hash"]: row
            for row in _stored_documents(tables) + _scraped_documents(tables)
        }.values()
    )


def test_collection_upserts_and_exports(spark, tables, out):
    expected = _upserted_documents(tables)
    links = _harvested_links(tables)
    assert_same_rows(collection.collect_articles(spark, tables.path, out), expected)
    assert all(
        list(line) == list(DOCUMENT_COLUMNS)
        for line in exported_objects(f"{out}/features")
    )

    initial_link_count = len(tables.rows("link_store"))
    row_counts = {
        "link_store": initial_link_count + len(links),
        "feature_store": len(expected),
    }
    assert report(out, "store_rows") == row_counts
    saved = collect_records(
        open_link_store(spark, tables.path, out).read().orderBy("link_id")
    )
    assert [link["url"] for link in saved[initial_link_count:]] == [
        link["url"] for link in links
    ]
    assert len({link["link_id"] for link in saved}) == len(saved)
    counts = report(out, "scrape")
    assert counts["total"] == len({link["url"] for link in links})
    assert (
        counts["success"]
        == counts["total"] - counts["failures"]
        == len(_scraped_documents(tables))
    )


def test_collection_can_append(spark, small, out):
    result = collection.collect_articles(spark, small.path, out, upsert=False)
    assert_same_rows(result, _stored_documents(small) + _scraped_documents(small))


@pytest.mark.parametrize("unfinished", ["feature_store/_000002", "features/current"])
def test_rerun_after_interruption_produces_same_store(spark, small, out, unfinished):
    with stopping_at(unfinished):
        collection.collect_articles(spark, small.path, out)
    assert_same_rows(
        collection.collect_articles(spark, small.path, out), _upserted_documents(small)
    )


def test_interrupted_collection_resumes_from_saved_links(spark, tmp_path, out):
    inputs = Tables.create(
        tmp_path / "tables",
        **{**EDGE_CASE_TABLES, "link_store": [], "feature_store": []},
    )
    with stopping_at("feature_store/_000002"):
        collection.collect_articles(spark, inputs.path, out)
    collection.resume_collection(spark, inputs.path, out)
    exported_df = export_feature_store(spark, inputs.path, out).select("url")
    assert_same_rows(
        exported_df, [only(document, "url") for document in _scraped_documents(inputs)]
    )


def test_collected_articles_are_clustered(spark, tables):
    points = plain_clusters.feature_matrix(
        plain_clusters.articles(_upserted_documents(tables))
    )
    profiles = collect_records(collect_and_cluster(spark, tables.path))
    sizes = [profile["n"] for profile in profiles]
    means = plain_clusters.feature_matrix(profiles)
    assert sum(sizes) == len(points)
    assert sizes @ means == pytest.approx(points.sum(axis=0))
    scaled = (plain_clusters.standardise(values, points) for values in (points, means))
    assignments = plain_clusters.nearest(*scaled)[0].tolist()
    assert sizes == pytest.approx(
        [*map(assignments.count, range(len(sizes)))], abs=0.05 * sum(sizes)
    )


def test_listed_articles_are_scraped(spark, tables, out):
    pages = plain.loaded_pages(tables.rows("article_pages"))
    links = tables.rows("link_store")
    expected = [
        {
            "link_id": link["link_id"],
            **plain.document(pages[link["url"]], link["title"]),
        }
        for link in links
        if link["url"] in pages
    ]
    assert_same_rows(
        collection.scrape_listed_articles(spark, tables.path, out), expected
    )
    assert only(report(out, "listed_scrape"), "total", "success") == {
        "total": len(links),
        "success": len(expected),
    }


def test_scrape_link_files_returns_status_for_every_link(spark, tables, out):
    pages = plain.current(tables.rows("article_pages"))
    expected = []
    scraped_cols = ("url_hash", "scraped_at", *PAGE_FIELDS)
    for link in tables.sql(READ_LINK_FILES):
        status = plain.status(pages.get(link["url"], {}).get("html"))
        document = plain.document(pages[link["url"]], None) if status == "ok" else {}
        row = {
            **link,
            "status": status,
            **{name: document.get(name) for name in scraped_cols},
        }
        expected.append(
            only(row, "file_id", "link_pos", "status", "title", "url", *scraped_cols)
        )
    assert_same_rows(collection.scrape_link_files(spark, tables.path, out), expected)
    statuses = [row["status"] for row in expected]
    counts = report(out, "link_file_scrape")
    assert counts["total"] == counts["success"] + counts["failures"] == len(expected)
    assert [counts["success"], counts["timeouts"]] == [
        *map(statuses.count, ("ok", "timeout"))
    ]


def test_scrape_counters(spark, odd, out):
    collection.scrape_listed_articles(spark, odd.path, out)
    counts = {
        "total": 15,
        "success": 9,
        "failures": 6,
        "timeouts": 1,
        "empty_fields": 4,
    }
    assert report(out, "listed_scrape") == counts


def test_resume_scrapes_only_pending_links_and_is_idempotent(spark, tables, out):
    stored = _stored_documents(tables)
    stored_keys = {row["url_hash"] for row in stored}
    pages = plain.current(tables.rows("article_pages"))
    links = sorted(tables.rows("link_store"), key=lambda link: -link["link_id"])
    titles = {link["url"]: link["title"] for link in links if link["url"]}
    pending, inserted = [], []
    for url, title in titles.items():
        if md5(url) not in stored_keys:
            html = pages[url]["html"] if url in pages else None
            link = {
                "url": url,
                "url_hash": md5(url),
                "title": title,
                "status": plain.status(html),
            }
            pending.append(link | only(plain.features(html), *FEATURES))
            inserted += (
                [plain.document(pages[url], title)] if link["status"] == "ok" else []
            )

    assert_same_rows(collection.resume_collection(spark, tables.path, out), pending)
    failed = [link for link in pending if link["status"] != "ok"]
    assert_same_rows(collection.resume_collection(spark, tables.path, out), failed)
    store = open_feature_store(spark, tables.path, out)
    assert_same_rows(
        with_integer_features(store.read()).select(*DOCUMENT_COLUMNS), stored + inserted
    )
