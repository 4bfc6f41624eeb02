"""Test the article page jobs against a reference implementation that parses HTML into trees."""

import gc
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from pagestrata.functions.html import Extractor, count_extractor, extract_html_fields
from pagestrata.operators.extraction import (
    PageLayout,
    extract_snapshot_features,
    extract_page_fields,
)
from pagestrata.plans import pages
from pagestrata.schemas import FEATURES
from tests import plain_pages as plain
from tests.odd_rows import md5
from tests.plain_clusters import profile
from tests.support import assert_same_rows, only, collect_records, site_of

PARAGRAPH_SELECTOR = "#mw-content-text .mw-parser-output > p"


def test_extracts_features_for_every_snapshot(spark, tables):
    expected = [
        only(page, "page_id", "url")
        | {"url_hash": md5(page["url"]), "status": plain.status(page["html"])}
        | plain.features(page["html"])
        for page in plain.in_order(tables.rows("article_pages"))
    ]
    assert_same_rows(pages.extract_article_features(spark, tables.path), expected)


def test_malformed_page_does_not_fail_batch(spark):
    # Synthetic data: an invalid UTF-8 byte and a numeric entity too long to convert.
    prefix = b"<p id=content><b id=mw-content-text>"
    html_rows = [(prefix + b"a\xff",), (prefix + b"&#" + b"9" * 5_000,), (prefix,)]
    snapshots = spark.createDataFrame(html_rows, "raw binary").selectExpr(
        "string(raw) AS html"
    )
    outcomes = (
        extract_snapshot_features(snapshots)
        .select("status", "page_length_chars")
        .collect()
    )
    assert outcomes == [("ok", 2), ("error", None), ("ok", 0)]


def test_arrow_memory_per_task_is_bounded(spark):
    # Synthetic data: 40 MB of distinct pages in a single task.
    html_expr = "concat('<p id=content>', id, repeat('x', 100000)) AS html"
    snapshots = spark.newSession().range(400, numPartitions=1).selectExpr(html_expr)
    memory_probe = Extractor(("p",), pa.int64(), lambda *_: pa.total_allocated_bytes())
    sizes = [
        row.held
        for row in extract_page_fields(snapshots, {"held": memory_probe}).collect()
    ]
    assert len(sizes) == 400 and max(sizes) < 16 << 20


def test_batch_memory_is_released_without_garbage_collection(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.functions.arrow_udf", lambda _: lambda function: function
    )
    # Synthetic data: 2 MB of distinct tags.
    batch = pa.array([f"<x{n}><a href='{n:01000}'>" for n in range(2_000)])
    gc.disable()
    tracemalloc.start()
    try:
        result = extract_html_fields(batch, {"links": count_extractor("a")})
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert result.to_pylist() == [{"links": 1}] * 2_000
    assert retained_bytes < 1 << 20


def test_visible_text(spark, tables):
    expected = [
        only(page, "url", "page_id") | {"text": text, "page_length_chars": len(text)}
        for page in plain.loaded_pages(tables.rows("article_pages")).values()
        if (text := plain.tree(page["html"]).first_text("#mw-content-text")) is not None
    ]
    assert_same_rows(pages.article_visible_text(spark, tables.path), expected)


def test_first_paragraphs(spark, tables):
    expected = []
    for page in plain.loaded_pages(tables.rows("article_pages")).values():
        raw_text = plain.tree(page["html"]).first_text(PARAGRAPH_SELECTOR)
        text = raw_text or ""
        state = {None: "missing", "": "blank"}.get(
            raw_text, "cut" if len(text) > 500 else "whole"
        )
        paragraph = {
            "first_paragraph": text[:500],
            "full_chars": len(text),
            "state": state,
        }
        expected.append(only(page, "url", "page_id") | paragraph)
    assert_same_rows(pages.article_first_paragraphs(spark, tables.path), expected)


def test_outcomes_by_site(spark, tables):
    site_counts = defaultdict(Counter)
    for page in plain.in_order(tables.rows("article_pages")):
        status = plain.status(page["html"])
        tree = plain.tree(page["html"])
        ok = status == "ok"
        flags = {
            "total": True,
            "success": ok,
            "failures": not ok,
            "timeouts": status == "timeout",
            "empty_fields": ok and not tree.select(PARAGRAPH_SELECTOR),
            "no_content": ok and not tree.select("#mw-content-text"),
            "with_infobox": ok and bool(tree.select("table.infobox")),
        }
        site_counts[site_of(page["url"])].update(
            {name: int(flag) for name, flag in flags.items()}
        )
    expected = [
        {"site": site, **counts}
        | {"failure_rate": 100 * counts["failures"] / counts["total"]}
        | {"empty_fields_rate": 100 * counts["empty_fields"] / counts["total"]}
        for site, counts in site_counts.items()
    ]
    assert_same_rows(pages.page_outcomes_by_site(spark, tables.path), expected)


def test_changes_between_snapshots(spark, tables):
    expected, latest_by_url = [], {}
    for page in plain.in_order(tables.rows("article_pages")):
        if plain.status(page["html"]) != "ok":
            continue
        if previous := latest_by_url.get(page["url"]):
            new, old = plain.features(page["html"]), plain.features(previous["html"])
            seconds = int((page["fetched_at"] - previous["fetched_at"]).total_seconds())
            expected.append(
                only(page, "page_id", "url")
                | {"previous_page_id": previous["page_id"], "seconds_since": seconds}
                | {name: new[name] - old[name] for name in FEATURES}
            )
        latest_by_url[page["url"]] = page
    assert_same_rows(pages.snapshot_changes(spark, tables.path), expected)


def test_stale_documents(spark, tables):
    latest_by_url = plain.loaded_pages(tables.rows("article_pages"))
    expected = []
    for stored in tables.rows("feature_store"):
        page = latest_by_url.get(stored["url"])
        if page and (
            stored["scraped_at"] is None or page["fetched_at"] > stored["scraped_at"]
        ):
            extracted = plain.features(page["html"])
            if changed := [
                name for name in FEATURES if extracted[name] != stored[name]
            ]:
                expected.append(
                    only(stored, "url_hash", "url")
                    | {"page_id": page["page_id"], "changed": changed}
                    | {"stored_length": stored["page_length_chars"]}
                    | {"page_length": extracted["page_length_chars"]}
                )
    assert_same_rows(pages.stale_store_documents(spark, tables.path), expected)


def test_category_profiles(spark, tables):
    categories = defaultdict(list)
    for page in plain.loaded_pages(tables.rows("article_pages")).values():
        features = plain.features(page["html"])
        items = plain.tree(page["html"]).select("#mw-normal-catlinks ul li")
        if features["page_length_chars"] > 100:
            for name in {item.text() for item in items} - {""}:
                categories[name].append(features)
    expected = [
        {"category": name, **profile(members)} for name, members in categories.items()
    ]
    assert_same_rows(pages.category_profiles(spark, tables.path), expected)


def test_extracts_features_from_alternate_layout(spark, tables):
    expected = []
    for page in tables.rows("pages"):
        status = plain.status(page["html"], "article")
        tree = plain.tree(page["html"])
        fields = {
            "first_paragraph": (tree.first_text("article p") or "")[:500],
            "page_length_chars": len(tree.first_text("article") or ""),
            "num_sections": len(tree.select("article h1, article h2, article h3")),
            "num_paragraphs": len(tree.select("article p")),
            "num_links": len(tree.select("nav a")),
        }
        fields = fields if status == "ok" else dict.fromkeys(fields)
        expected.append({"page_id": page["page_id"], "status": status, **fields})
    assert_same_rows(pages.custom_selector_features(spark, tables.path), expected)


def test_selectors_are_configurable(spark, odd):
    layout = PageLayout(
        ready="nav", content="nav", paragraph="h1", counts={"num_breaks": "b > br"}
    )
    result = pages.custom_selector_features(spark, odd.path, layout).filter(
        "status = 'ok'"
    )
    assert collect_records(result.drop("status")) == [
        {"page_id": 1, "first_paragraph": "t", "page_length_chars": 2, "num_breaks": 1}
    ]
