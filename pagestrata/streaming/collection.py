"""Streaming ingestion of links, pages and documents into stores, tolerating out-of-order data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.urls import has_url, url_hash
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.extraction import extract_snapshot_features, filter_loaded
from pagestrata.operators.keyed import first_per_key, last_per_key, bloom_prefilter
from pagestrata.operators.upserts import UPSERT_KEY
from pagestrata.schemas import PAGE_FIELDS, TABLES
from pagestrata.sources.link_lists import file_links, parse_link_files
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import (
    AppendTable,
    KeyedTable,
    open_feature_store,
    read_store,
    with_integer_features,
)
from pagestrata.sources.tables import stream_table
from pagestrata.streaming.running import for_each_batch
from pagestrata.workspace import cached, output_folder

_PAGE_COLUMNS = {
    UPSERT_KEY: "string",
    "url": "string",
    "page_id": "bigint",
    "scraped_at": "timestamp_ntz",
}
_FAILED_PAGE_COLUMNS = {**_PAGE_COLUMNS, "status": "string"}
_QUEUED_LINK_COLUMNS = {
    "url": "string",
    UPSERT_KEY: "string",
    "file_id": "bigint",
    "title": "string",
}


def _upsert_if_newer(
    store: KeyedTable, updates: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert the latest row per key by ``order_by``, unless the stored row is at least as recent.

    Store columns missing from ``updates`` keep their existing values.
    """
    update_cols = [name for name in store.columns if name in updates.columns]
    preserved_cols = [name for name in store.columns if name not in update_cols]
    with cached(
        last_per_key(updates.select(*update_cols), [UPSERT_KEY], order_by)
    ) as latest:
        stored = store.lookup(latest, *order_by, *preserved_cols)
        stored = stored.select(
            UPSERT_KEY, F.struct(*order_by).alias("stored"), *preserved_cols
        )
        is_newer = F.isnull("stored") | (F.struct(*order_by) > F.col("stored"))
        store.put(
            latest.join(stored, UPSERT_KEY, "left").filter(is_newer).drop("stored")
        )


def stream_pages_to_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the features of each article's latest successful snapshot into ``latest_pages``.

    Failures are logged to ``failed_pages``. Failed or stale snapshots never overwrite stored rows.
    """
    out_dir = output_folder(spark, out_dir)
    store = KeyedTable(
        spark, f"{out_dir}/latest_pages", {**_PAGE_COLUMNS, **PAGE_FIELDS}, [UPSERT_KEY]
    )
    failures = KeyedTable(
        spark, f"{out_dir}/failed_pages", _FAILED_PAGE_COLUMNS, ["page_id"]
    )

    def process_batch(pages: DataFrame, _: str) -> None:
        pages = ensure_min_partitions(pages, "page_id").withColumnRenamed(
            "fetched_at", "scraped_at"
        )
        with cached(
            extract_snapshot_features(pages).select("*", url_hash())
        ) as features:
            failures.put(
                features.filter(F.col("status") != "ok")
                .select(*_FAILED_PAGE_COLUMNS)
                .distinct()
            )
            _upsert_if_newer(store, filter_loaded(features), ["scraped_at", "page_id"])

    for_each_batch(
        stream_table(spark, data_dir, "article_pages"), store.path, process_batch
    )
    return store.read()


def stream_upsert_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert scraped documents into the feature store, routing rows with a null key to ``refused``.

    The store tracks ``doc_seq`` per row and keeps the last saved document regardless of arrival order.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_feature_store(spark, data_dir, out_dir)
    rejected = AppendTable(spark, f"{out_dir}/refused", TABLES["scraped_features"])

    def process_batch(documents: DataFrame, batch_label: str) -> None:
        rejected.append(documents.filter(F.isnull(UPSERT_KEY)), batch_label)
        _upsert_if_newer(store, documents.filter(F.isnotnull(UPSERT_KEY)), ["doc_seq"])

    for_each_batch(
        stream_table(spark, data_dir, "scraped_features"), store.path, process_batch
    )
    write_report(spark, out_dir, "refused", {"documents": rejected.read().count()})
    return with_integer_features(store.read())


def stream_new_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add each URL to ``link_queue`` once, unless it is already in the link store.

    The queue also serves as the deduplication state. Malformed files are skipped.
    """
    out_dir = output_folder(spark, out_dir)
    queue = KeyedTable(spark, f"{out_dir}/link_queue", _QUEUED_LINK_COLUMNS, ["url"])

    def process_batch(files: DataFrame, _: str) -> None:
        links = file_links(parse_link_files(files)).filter(has_url())
        stored_urls = read_store(spark, data_dir, out_dir, "link_store").select("url")
        with cached(first_per_key(links, ["url"], ["file_id", "link_pos"])) as deduped:
            known_urls = bloom_prefilter(
                stored_urls, deduped, ["url"], deduped.count()
            ).distinct()
            new_links = deduped.join(
                known_urls.union(queue.lookup(deduped)), "url", "left_anti"
            )
            queue.put(new_links.select("url", url_hash(), "file_id", "title"))

    for_each_batch(
        stream_table(spark, data_dir, "link_files"), queue.path, process_batch
    )
    return queue.read()
