"""Feature extraction from saved article pages.

HTML is by far the largest column, so pages are parsed in the scan stage and only the small results
are shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions.html import (
    Extractor,
    count_extractor,
    text_length_extractor,
    extract_html_fields,
    text_of,
)
from pagestrata.functions.urls import url_hash
from pagestrata.operators import keyed
from pagestrata.operators.costly import ensure_min_partitions, with_non_inlined_column
from pagestrata.session import limit_batches
from pagestrata.workspace import write_scratch_table, write_scratch_table_with_metrics

PARAGRAPH_CHARS = 500
SNAPSHOT_ORDER = ("fetched_at", "page_id")
# A URL is hot if it has more than 1 / HOT_URLS of all snapshots, which caps the number of hot URLs.
HOT_URLS = 100_000


@dataclass(frozen=True)
class PageLayout:
    """Selectors for the elements of a site's pages.

    A page counts as loaded if ``ready`` matches. ``content`` and ``paragraph`` use their first
    match, and ``counts`` maps each output column to the selector whose matches it counts.
    """

    ready: str
    content: str
    paragraph: str
    counts: Mapping[str, str]


# Selectors for an encyclopedia article.
ARTICLE = PageLayout(
    ready="#content",
    content="#mw-content-text",
    paragraph="#mw-content-text .mw-parser-output > p",
    counts={
        "num_sections": "#mw-content-text h2, #mw-content-text h3",
        "num_references": ".references li",
        "num_infoboxes": "table.infobox",
        "num_infobox_rows": "table.infobox:first tr",
        "num_categories": "#mw-normal-catlinks ul li",
        "num_images": "#mw-content-text img",
    },
)


def extract_page_fields(
    pages: DataFrame, extractors: Mapping[str, Extractor], layout: PageLayout = ARTICLE
) -> DataFrame:
    """Replace ``html`` with ``status`` and one column per extractor (null unless status is 'ok').

    The status is 'error' for a missing or unreadable page, and 'timeout' if the layout's ``ready``
    selector does not match.
    """
    limit_batches(pages.sparkSession)
    fields = extract_html_fields(
        "html", {"_ready": count_extractor(layout.ready), **extractors}
    )
    is_ready = F.col("_answers._ready") > 0
    return with_non_inlined_column(pages, "_answers", fields).select(
        *(name for name in pages.columns if name != "html"),
        F.when(is_ready, "ok")
        .when(~is_ready, "timeout")
        .otherwise("error")
        .alias("status"),
        *(F.when(is_ready, F.col("_answers")[name]).alias(name) for name in extractors),
    )


def truncate_paragraph(paragraph: str) -> Column:
    """Truncate a paragraph to ``PARAGRAPH_CHARS``, replacing null with an empty string."""
    return F.substring(F.coalesce(paragraph, F.lit("")), 1, PARAGRAPH_CHARS)


def page_features(
    pages: DataFrame, layout: PageLayout, **extra_extractors: Extractor
) -> DataFrame:
    """Extract the first paragraph, the text length and the layout's counts from each page."""
    extractors = {
        "first_paragraph": text_of(layout.paragraph),
        "page_length_chars": text_length_extractor(layout.content),
        **{name: count_extractor(selector) for name, selector in layout.counts.items()},
        **extra_extractors,
    }
    is_ok = F.col("status") == "ok"
    return extract_page_fields(pages, extractors, layout).withColumns(
        {
            "paragraph_missing": F.when(is_ok, F.isnull("first_paragraph")),
            "first_paragraph": F.when(is_ok, truncate_paragraph("first_paragraph")),
        }
    )


def extract_snapshot_features(
    pages: DataFrame, **extra_extractors: Extractor
) -> DataFrame:
    """Extract the page fields of a feature document from each article snapshot."""
    features = page_features(pages, ARTICLE, **extra_extractors)
    return features.withColumn("has_infobox", F.col("num_infoboxes") > 0).drop(
        "num_infoboxes"
    )


def prefilter_latest_snapshots(
    pages: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Before parsing, drop most snapshots that are superseded or not in ``urls``.

    The latest snapshots are identified without reading any HTML, and pages are filtered in the
    scan stage. The result is a superset: deduplicate it with ``latest_snapshot_per_url`` after
    parsing.
    """
    versions = pages.select("url", *SNAPSHOT_ORDER)
    latest = keyed.last_per_key(
        versions, ["url"], SNAPSHOT_ORDER, F.count("*").alias("saved")
    )
    if urls is not None:
        latest = latest.join(urls.select("url").distinct(), "url", "left_semi")
    latest, metrics = write_scratch_table_with_metrics(
        latest, urls=F.count("*"), saved=F.sum("saved")
    )
    pages = ensure_min_partitions(pages, "page_id")
    if keyed.fits_bloom_filter(metrics["urls"]):
        return keyed.bloom_prefilter(pages, latest, ["page_id"], metrics["urls"])
    num_excluded = versions.count() - metrics["urls"]
    if keyed.fits_bloom_filter(num_excluded):
        excluded_ids = write_scratch_table(
            versions.select("page_id").join(latest, "page_id", "left_anti")
        )
        return keyed.bloom_anti_join(pages, excluded_ids, ["page_id"], num_excluded)
    # Neither set fits a Bloom filter, so use an exact anti join to deduplicate only the hot URLs.
    hot_urls = latest.filter(F.col("saved") > metrics["saved"] / HOT_URLS)
    hot_urls = F.broadcast(
        hot_urls.select("url", "page_id").toDF("hot_url", "current_id")
    )
    return pages.join(
        hot_urls, F.expr("url = hot_url AND page_id <> current_id"), "left_anti"
    )


def latest_snapshot_per_url(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each URL, whether or not it loaded."""
    return keyed.last_per_key(snapshots, ["url"], SNAPSHOT_ORDER)


def filter_loaded(snapshots: DataFrame) -> DataFrame:
    """Keep the rows whose page loaded successfully."""
    return snapshots.filter(F.col("status") == "ok")


def extract_latest_features(
    pages: DataFrame, urls: DataFrame | None = None, **extra_extractors: Extractor
) -> DataFrame:
    """Return the status and features of the latest snapshot for each URL.

    If ``urls`` is given, only the rows for those URLs are valid, so join the result to ``urls``.
    """
    return latest_snapshot_per_url(
        extract_snapshot_features(
            prefilter_latest_snapshots(pages, urls), **extra_extractors
        )
    )


def scrape(links: DataFrame, pages: DataFrame, link_id: str | None = None) -> DataFrame:
    """Build a feature document for each link, with ``status`` 'error' if no page was saved.

    If ``links`` can contain duplicate URLs, ``link_id`` names the column that identifies each link.
    """
    features = extract_latest_features(pages, links).withColumnRenamed(
        "fetched_at", "scraped_at"
    )
    if link_id:
        documents = keyed.salted_join(links, features, ["url"], link_id)
    else:
        documents = links.join(features, "url", "left")
    return documents.select("*", url_hash()).fillna({"status": "error"})
