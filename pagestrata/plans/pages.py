"""Jobs that parse the HTML of saved article pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.html import (
    Extractor,
    count_extractor,
    text_of,
    texts_extractor,
)
from pagestrata.functions.rates import rate
from pagestrata.functions.times import whole_seconds_between
from pagestrata.functions.urls import site, url_hash
from pagestrata.operators import extraction
from pagestrata.operators.attempts import outcome_counts, outcome_flags
from pagestrata.operators.cleaning import is_article
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.extraction import (
    ARTICLE,
    PARAGRAPH_CHARS,
    SNAPSHOT_ORDER,
    PageLayout,
    filter_loaded,
)
from pagestrata.operators.keyed import salted_join
from pagestrata.operators.ordered import with_previous
from pagestrata.operators.statistics import profile_groups
from pagestrata.schemas import FEATURES, PAGE_FIELDS
from pagestrata.sources.stores import read_store, with_integer_features
from pagestrata.sources.tables import read_table

# CSS selectors for pages that use plain semantic HTML.
PLAIN_PAGE_LAYOUT = PageLayout(
    ready="article",
    content="article",
    paragraph="article p",
    counts={
        "num_sections": "article h1, article h2, article h3",
        "num_paragraphs": "article p",
        "num_links": "nav a",
    },
)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "article_pages"), "page_id"
    )


def _probe_current_pages(
    spark: SparkSession, data_dir: str, **extractors: Extractor
) -> DataFrame:
    pages = extraction.prefilter_latest_snapshots(
        read_table(spark, data_dir, "article_pages")
    )
    return extraction.extract_page_fields(pages, extractors)


def _extract_numeric_features(
    spark: SparkSession,
    data_dir: str,
    urls: DataFrame | None = None,
    **extractors: Extractor,
) -> DataFrame:
    """Extract features from the latest snapshots, dropping paragraph text before the shuffle."""
    pages = extraction.prefilter_latest_snapshots(
        read_table(spark, data_dir, "article_pages"), urls
    )
    features = extraction.extract_snapshot_features(pages, **extractors).drop(
        "first_paragraph"
    )
    return extraction.latest_snapshot_per_url(features)


def extract_article_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract structural features from every snapshot, returning a failure row for invalid pages.

    ``status`` is 'error' if there is no HTML, 'timeout' if the content element is missing, and
    otherwise 'ok'. Only 'ok' rows have features.
    """
    features = extraction.extract_snapshot_features(_read_snapshots(spark, data_dir))
    deduplicated = features.select("page_id", "url", "status", *PAGE_FIELDS).distinct()
    return deduplicated.select("page_id", "url", url_hash(), "status", *PAGE_FIELDS)


def custom_selector_features(
    spark: SparkSession, data_dir: str, layout: PageLayout = PLAIN_PAGE_LAYOUT
) -> DataFrame:
    """Extract page features using the custom selectors in ``layout``."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"), "page_id")
    return extraction.page_features(pages, layout).select(
        "page_id", "status", "first_paragraph", "page_length_chars", *layout.counts
    )


def article_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all visible text from the content element of each article's latest snapshot.

    Comments, scripts, styles and hidden elements are excluded, and whitespace is collapsed.
    """
    texts = _probe_current_pages(spark, data_dir, text=text_of(ARTICLE.content))
    latest = extraction.latest_snapshot_per_url(texts).filter(F.isnotnull("text"))
    return latest.select(
        "url", "page_id", "text", F.length("text").alias("page_length_chars")
    )


def article_first_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's first paragraph and flag whether it is missing, blank or truncated.

    Uses the first paragraph that is a direct child of the article body, even if it is blank. The
    text is truncated to 500 characters; ``full_chars`` is its original length.
    """
    text_length = F.length("text")
    state = (
        F.when(F.isnull("text"), "missing")
        .when(text_length == 0, "blank")
        .when(text_length > PARAGRAPH_CHARS, "cut")
        .otherwise("whole")
    )
    paragraph_cols = {
        "first_paragraph": extraction.truncate_paragraph("text"),
        "full_chars": F.zeroifnull(text_length),
        "state": state,
    }
    texts = _probe_current_pages(spark, data_dir, text=text_of(ARTICLE.paragraph))
    latest = extraction.latest_snapshot_per_url(
        texts.withColumns(paragraph_cols).drop("text")
    )
    return filter_loaded(latest).select("url", "page_id", *paragraph_cols)


def page_outcomes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and incomplete snapshots per site, to help detect page layout changes.

    Historical snapshots are included, and duplicate snapshots are counted once.
    """
    extractors = {
        "paragraphs": count_extractor(ARTICLE.paragraph),
        "contents": count_extractor(ARTICLE.content),
        "infoboxes": count_extractor(ARTICLE.counts["num_infoboxes"]),
    }
    pages = extraction.extract_page_fields(_read_snapshots(spark, data_dir), extractors)
    pages = pages.withColumn("paragraph_missing", F.col("paragraphs") == 0)
    outcomes = pages.select(
        "page_id", site(), *outcome_flags(), "contents", "infoboxes"
    ).distinct()
    site_counts = outcomes.groupBy("site").agg(
        *(count.alias(name) for name, count in outcome_counts().items()),
        F.count_if(F.col("contents") == 0).alias("no_content"),
        F.count_if(F.col("infoboxes") > 0).alias("with_infobox"),
    )
    return site_counts.select(
        "*",
        rate("failures", "total").alias("failure_rate"),
        rate("empty_fields", "total").alias("empty_fields_rate"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature deltas between consecutive successfully loaded snapshots of each article.

    Each feature column holds the difference from the URL's previous loaded snapshot. Failed
    snapshots are skipped.
    """
    lag_cols = (*SNAPSHOT_ORDER, *FEATURES)
    features = filter_loaded(
        extraction.extract_snapshot_features(_read_snapshots(spark, data_dir))
    )
    snapshots = features.select("url", *lag_cols).distinct()
    pairs = with_previous(snapshots, ["url"], SNAPSHOT_ORDER, lag_cols)
    return pairs.filter(F.isnotnull("previous")).select(
        "page_id",
        "url",
        F.col("previous.page_id").alias("previous_page_id"),
        whole_seconds_between(F.col("previous.fetched_at"), F.col("fetched_at")).alias(
            "seconds_since"
        ),
        *((F.col(name) - F.col(f"previous.{name}")).alias(name) for name in FEATURES),
    )


def stale_store_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored documents that differ from a newer snapshot, and list the changed features.

    A null ``scraped_at`` is treated as older than any snapshot, and a missing feature as changed.
    """
    store = with_integer_features(read_store(spark, data_dir, out_dir, "feature_store"))
    latest = _extract_numeric_features(spark, data_dir, store)
    pages = filter_loaded(latest).select(
        "url", *SNAPSHOT_ORDER, F.struct(*FEATURES).alias("page")
    )
    changed_features = (
        F.expr(f"if({name} <=> page.{name}, NULL, '{name}')") for name in FEATURES
    )
    has_newer_snapshot = F.isnull("scraped_at") | (
        F.col("fetched_at") > F.col("scraped_at")
    )
    outdated = salted_join(store, pages, ["url"], "url_hash", "inner").filter(
        has_newer_snapshot
    )
    return outdated.select(
        "url_hash",
        "url",
        "page_id",
        F.array_compact(F.array(*changed_features)).alias("changed"),
        F.col("page_length_chars").alias("stored_length"),
        F.col("page.page_length_chars").alias("page_length"),
    ).filter(F.size("changed") > 0)


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and label each category in the latest snapshots, in the same way as clusters.

    An article is counted once in each of its categories. Categories with the same name are merged
    across sites.
    """
    extractor = texts_extractor(ARTICLE.counts["num_categories"])
    articles = _extract_numeric_features(spark, data_dir, categories=extractor).filter(
        is_article()
    )
    category = F.explode(F.array_remove(F.array_distinct("categories"), ""))
    return profile_groups(articles.withColumn("category", category), "category")
