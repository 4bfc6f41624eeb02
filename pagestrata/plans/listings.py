"""Jobs that process saved pages of paginated category listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.operators import harvest
from pagestrata.operators.chains import walk_chains
from pagestrata.operators.keyed import fan_out_join, first_per_key
from pagestrata.sources.link_lists import write_link_files
from pagestrata.sources.stores import read_store
from pagestrata.sources.tables import read_table
from pagestrata.workspace import (
    checkpoint,
    output_folder,
    write_scratch_table,
    create_local_dataframe,
)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.parse_listings(read_table(spark, data_dir, "listing_pages"))


def _run_harvest(
    spark: SparkSession, data_dir: str, target_count: int
) -> harvest.Harvest:
    requests = read_table(spark, data_dir, "harvest_requests")
    listings = write_scratch_table(_read_listings(spark, data_dir))
    return harvest.Harvest.run(
        harvest.normalise_requests(requests, target_count), listings
    )


def listing_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article links from each listing page, with their text, absolute URL and position.

    Duplicate links are kept. Links outside the member list or without an href are excluded.
    """
    links = harvest.member_links(_read_listings(spark, data_dir))
    return links.select("page_url", "link_pos", "title", "url")


def unseen_listing_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find article links that appear in listings but not in the link store.

    Covers all saved listings, whether requested or not. Returns each URL with the title and page of
    its first occurrence, and the number of pages that list it.
    """
    first_occurrences = first_per_key(
        harvest.member_links(_read_listings(spark, data_dir).drop("next_url")),
        ["url"],
        ["fetched_at", "page_url", "link_pos"],
        F.count_distinct("page_url").alias("listing_count"),
    )
    stored_urls = (
        read_store(spark, data_dir, out_dir, "link_store").select("url").distinct()
    )
    unseen_links = first_occurrences.join(stored_urls, "url", "left_anti")
    return unseen_links.select("url", "title", "page_url", "listing_count")


def walk_listing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each request's pagination to the end, stopping at a missing page or before a cycle.

    Returns one row per request and saved page, with a zero-based ``hop``. Target counts are
    ignored but, as in a harvest, traversal ends at a page without member links.
    """
    requests = harvest.normalise_requests(
        read_table(spark, data_dir, "harvest_requests")
    )
    listings = checkpoint(
        _read_listings(spark, data_dir).select("page_url", "member_links", "next_url")
    )
    visits = walk_chains(
        requests.select("start_url"), harvest.get_pagination_edges(listings)
    )
    request_pages = fan_out_join(
        requests, visits.join(listings, "page_url"), ["start_url"], "request_id"
    )
    return request_pages.select("request_id", "hop", "page_url", "member_links")


def harvest_category_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_count: int = harvest.DEFAULT_TARGET,
) -> DataFrame:
    """Collect the first distinct article links of each requested category.

    ``target_count`` is the default for requests without a target. Each request's links are written
    to ``request_lists`` as one JSON array.
    """
    path = f"{output_folder(spark, out_dir)}/request_lists"
    result = _run_harvest(spark, data_dir, target_count)
    links = write_scratch_table(result.links())
    export_rows = links.unionByName(
        result.requests.select("request_id"), allowMissingColumns=True
    )
    write_link_files(export_rows, path, "request_id", "link_no")
    return links


def harvest_from_start_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_urls: Sequence[str] = (),
    target_count: int | None = None,
) -> DataFrame:
    """Harvest globally deduplicated links, attributing each to the first start URL that reaches it.

    If ``start_urls`` is empty, starts from every listing with no incoming 'next page' link, in URL
    order. ``target_count`` limits the total across all start URLs. Each start URL's links are
    written to ``start_lists`` as one JSON array, in a folder named after the URL's MD5 hash.
    """
    path = f"{output_folder(spark, out_dir)}/start_lists"
    listings = write_scratch_table(_read_listings(spark, data_dir))
    if start_urls:
        urls = dict.fromkeys(url.partition("#")[0] for url in start_urls)
        records = ({"start_url": url, "rank": rank} for rank, url in enumerate(urls))
        start_pages = create_local_dataframe(
            spark, records, {"start_url": "string", "rank": "int"}
        )
    else:
        start_pages = write_scratch_table(harvest.find_chain_heads(listings))
    links = write_scratch_table(
        harvest.harvest_with_global_dedup(start_pages, listings, target_count)
    )
    export_rows = links.unionByName(
        start_pages.select("start_url"), allowMissingColumns=True
    )
    write_link_files(
        export_rows.withColumn("start", F.md5("start_url")), path, "start", "link_no"
    )
    return links


def harvest_stop_reasons(
    spark: SparkSession, data_dir: str, target_count: int = harvest.DEFAULT_TARGET
) -> DataFrame:
    """Report each request's progress and stop reason, to help detect broken listings.

    ``stop_reason`` is 'target' if the target count was reached. Otherwise pagination ended
    ('last_page') or led to an already visited page ('loop'), an unsaved page ('missing_page') or a
    page without member links ('no_links').
    """
    return _run_harvest(spark, data_dir, target_count).outcomes()
