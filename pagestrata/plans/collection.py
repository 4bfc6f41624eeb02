"""End-to-end collection job, from listings to exported documents, and its restartable stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.rates import percent
from pagestrata.functions.urls import has_url, site, url_hash
from pagestrata.operators.attempts import outcome_counts, outcome_flags
from pagestrata.operators.cleaning import is_article
from pagestrata.operators.extraction import filter_loaded, scrape
from pagestrata.operators.harvest import DEFAULT_TARGET
from pagestrata.operators.upserts import build_upsert_rows
from pagestrata.plans.listings import harvest_category_links
from pagestrata.schemas import DOCUMENT_COLUMNS, FEATURES, LINK_COLUMNS, PAGE_FIELDS
from pagestrata.sources import link_lists, stores
from pagestrata.sources.exports import read_documents, write_documents
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import open_feature_store, open_link_store, read_store
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint, checkpoint_with_metrics, output_folder


def _scrape_and_report(
    links: DataFrame,
    data_dir: str,
    out_dir: str,
    report_name: str,
    id_col: str | None = None,
) -> DataFrame:
    """Scrape the linked pages in one pass and write outcome counts to ``<report_name>.json``."""
    spark = links.sparkSession
    documents = scrape(links, read_table(spark, data_dir, "article_pages"), id_col)
    documents, counts = checkpoint_with_metrics(
        documents.select("*", *outcome_flags()), **outcome_counts()
    )
    write_report(spark, out_dir, report_name, counts)
    return documents


def collect_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_count: int = DEFAULT_TARGET,
    upsert: bool = True,
) -> DataFrame:
    """Harvest category links, extract and store page features, and export the feature store.

    With ``upsert``, each document replaces the stored one with the same URL, so feature store
    writes are idempotent, even after an interrupted run. Otherwise, documents are appended to an
    unkeyed table. Returns the documents read back from the export.
    """
    out_dir = output_folder(spark, out_dir)
    links = harvest_category_links(spark, data_dir, out_dir, target_count)
    link_batch = links.withColumn("saved_at", F.localtimestamp())
    link_store = open_link_store(spark, data_dir, out_dir)
    link_count = sum(
        stores.append_load(link_store, link_batch, "request_id", "link_no")
    )

    unique_links = links.groupBy("url").agg(
        F.max_by("title", "request_id").alias("title")
    )
    documents = filter_loaded(
        _scrape_and_report(unique_links, data_dir, out_dir, "scrape")
    ).select(*DOCUMENT_COLUMNS)
    if upsert:
        store = open_feature_store(spark, data_dir, out_dir)
        store.put(build_upsert_rows(documents, store.lookup(documents, "store_id")))
    else:
        store = stores.AppendTable(
            spark, f"{out_dir}/appended_features", DOCUMENT_COLUMNS
        )
        store.start_from(read_table(spark, data_dir, "feature_store")).append(documents)

    export_path = f"{out_dir}/features"
    document_count = write_documents(
        stores.with_integer_features(store.read()), export_path
    )
    row_counts = {"link_store": link_count, "feature_store": document_count}
    write_report(spark, out_dir, "store_rows", row_counts)
    exported = read_documents(spark, export_path)
    return exported.withColumn("scraped_at", F.col("scraped_at").cast("timestamp_ntz"))


def scrape_listed_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape each stored link into a feature document; failures are counted and dropped.

    Returns one row per link whose latest page snapshot loaded, without deduplicating URLs. There
    is no fallback to an older successful snapshot, since it may be stale.
    """
    out_dir = output_folder(spark, out_dir)
    links = read_store(spark, data_dir, out_dir, "link_store").select(
        "link_id", "title", "url"
    )
    documents = _scrape_and_report(links, data_dir, out_dir, "listed_scrape", "link_id")
    return filter_loaded(documents).select("link_id", *DOCUMENT_COLUMNS)


def scrape_link_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Return a feature document or a failure status for each link in the link files.

    ``path`` is a JSON link list or a directory of them, as written by a harvest. If omitted, the
    ``link_files`` table is read. Unreadable files produce no rows. Failed links keep their title
    and URL, and their scraped fields are null.
    """
    out_dir = output_folder(spark, out_dir)
    if path:
        files = link_lists.load_link_files(spark, path)
    else:
        files = read_table(spark, data_dir, "link_files")
    links = link_lists.file_links(link_lists.parse_link_files(files))
    links = checkpoint(
        links.select(F.struct("file_id", "link_pos").alias("place"), *LINK_COLUMNS)
    )
    documents = _scrape_and_report(
        links, data_dir, out_dir, "link_file_scrape", "place"
    )
    scraped_fields = ("url_hash", "scraped_at", *PAGE_FIELDS)
    scraped_cols = (
        F.when(F.col("ok"), F.col(name)).alias(name) for name in scraped_fields
    )
    return documents.select("place.*", "status", *LINK_COLUMNS, *scraped_cols)


def resume_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scrape harvested URLs missing from the feature store and insert the successful results.

    Returns each pending URL with its earliest stored title, status and features. A rerun returns
    only the URLs that failed.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_feature_store(spark, data_dir, out_dir)
    links = read_store(spark, data_dir, out_dir, "link_store").filter(has_url())
    unique_links = links.groupBy("url").agg(
        F.min_by("title", "link_id").alias("title"), url_hash()
    )
    pending = checkpoint(
        unique_links.join(store.read(), "url_hash", "left_anti").drop("url_hash")
    )
    documents = _scrape_and_report(pending, data_dir, out_dir, "resumed_scrape")
    store.put(filter_loaded(documents).select(*DOCUMENT_COLUMNS))
    return documents.select("url", "url_hash", "title", "status", *FEATURES)


def collection_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the harvested URLs per site that are attempted, fetched, stored and clusterable.

    Each distinct URL counts once. The counts are independent: a URL can be stored without a logged
    attempt.
    """
    links = read_store(spark, data_dir, out_dir, "link_store")
    harvested = links.filter(has_url()).select("url").distinct()
    fetch_log = read_table(spark, data_dir, "fetch_attempts")
    attempted = fetch_log.groupBy("url").agg(
        F.bool_or(F.col("status") == "ok").alias("ever_ok")
    )
    store = read_store(spark, data_dir, out_dir, "feature_store")
    stored = store.select(
        "url_hash", is_article().eqNullSafe(True).alias("long_enough")
    )
    urls = harvested.join(attempted, "url", "left").select(
        site(), url_hash(), "ever_ok"
    )
    return (
        urls.join(stored, "url_hash", "left")
        .groupBy("site")
        .agg(
            F.count("*").alias("harvested"),
            F.count("ever_ok").alias("attempted"),
            F.count_if("ever_ok").alias("fetched"),
            F.count("long_enough").alias("stored"),
            F.count_if("long_enough").alias("clusterable"),
        )
        .withColumn("stored_pct", percent("stored", "harvested"))
    )
