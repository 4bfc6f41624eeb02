"""Jobs that process link list files and the append-only link store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.urls import has_url
from pagestrata.operators.extraction import SNAPSHOT_ORDER
from pagestrata.operators.keyed import first_per_key, last_per_key, salted_join
from pagestrata.schemas import LINK_COLUMNS
from pagestrata.sources import link_lists
from pagestrata.sources.exports import write_json_lines
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import append_load, open_link_store, read_store
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint, output_folder

# Number of links sampled for each scraping experiment.
SAMPLE_SIZES = {"waits": 50, "browser": 30, "rate": 40}


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_lists.parse_link_files(read_table(spark, data_dir, "link_files"))


def read_link_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read links with their positions, quarantining malformed files in ``unreadable_files``.

    A file must contain exactly one JSON array. Truncated files are rejected entirely, because a
    partial list could be mistaken for a complete one.
    """
    out_dir = output_folder(spark, out_dir)
    is_malformed = F.isnull("elements")
    files = _read_parsed_files(spark, data_dir)
    files = checkpoint(
        files.withColumn("json_text", F.when(is_malformed, F.col("json_text")))
    )
    malformed_files = files.filter(is_malformed).drop("elements")
    malformed_count = write_json_lines(malformed_files, f"{out_dir}/unreadable_files")
    write_report(spark, out_dir, "link_files", {"unreadable_files": malformed_count})
    return link_lists.file_links(files).drop("written_at")


def first_links_sample(
    spark: SparkSession, data_dir: str, sizes: Mapping[str, int] = SAMPLE_SIZES
) -> DataFrame:
    """Select the earliest links written, so all variants of an experiment use the same input.

    ``sizes`` maps each experiment to its sample size. Smaller samples are prefixes of larger ones,
    and duplicate or empty links are kept.
    """
    sort_cols = ("written_at", "file_id", "link_pos")
    links = link_lists.file_links(_read_parsed_files(spark, data_dir))
    earliest = links.orderBy(*sort_cols).limit(max(sizes.values()))
    collected = earliest.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols, *LINK_COLUMNS))).alias("links")
    )
    experiments = [
        F.struct(F.lit(name).alias("experiment"), F.lit(size).alias("size"))
        for name, size in sizes.items()
    ]
    return (
        collected.select(F.posexplode("links").alias("index", "link"))
        .select(
            F.inline(F.array(*experiments)),
            (F.col("index") + 1).alias("sample_no"),
            "link.*",
        )
        .filter(F.col("sample_no") <= F.col("size"))
        .select("experiment", "sample_no", "file_id", *LINK_COLUMNS)
    )


def export_link_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each load in the link store as an indented JSON array and read the files back.

    Files are streamed to ``load_lists`` regardless of size, but each returned row holds an entire
    load.
    """
    path = f"{output_folder(spark, out_dir)}/load_lists"
    links = read_store(spark, data_dir, out_dir, "link_store")
    link_lists.write_link_files(links, path, "load_id", "link_id")
    loads = link_lists.read_link_lists(spark, path, "load_id")
    return loads.select("load_id", F.size("links").alias("link_count"), "links")


def append_link_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append links from all valid files to the link store as one load, without deduplicating.

    Returns the full store. Each link is identified by its source file and position, or by its
    ``link_id`` if it has no source file.
    """
    out_dir = output_folder(spark, out_dir)
    store = open_link_store(spark, data_dir, out_dir)
    incoming_links = link_lists.file_links(_read_parsed_files(spark, data_dir))
    incoming_links = incoming_links.withColumnRenamed("written_at", "saved_at")
    _, appended_count = append_load(store, incoming_links, "file_id", "link_pos")
    write_report(spark, out_dir, "link_append", {"links_appended": appended_count})
    return store.read().select(
        F.when(F.isnull("file_id"), "store").otherwise("file").alias("origin"),
        F.coalesce("file_id", "link_id").alias("source_id"),
        F.zeroifnull("link_pos").alias("link_pos"),
        "saved_at",
        *LINK_COLUMNS,
    )


def first_seen_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored links by URL and count the occurrences of each.

    Keeps the row with the lowest ``link_id``. URLs are not normalised, and empty ones are excluded.
    """
    return first_per_key(
        read_store(spark, data_dir, out_dir, "link_store").filter(has_url()),
        ["url"],
        ["link_id"],
        F.count("*").alias("times_seen"),
        F.count_distinct("load_id").alias("loads"),
    ).select("url", "link_id", "title", "saved_at", "times_seen", "loads")


def link_page_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join each stored link to the latest snapshot of its page.

    ``status`` is 'found', or the reason the lookup failed: 'no_url', 'not_saved' or 'no_html'.
    """
    pages = read_table(spark, data_dir, "article_pages")
    latest_snapshots = last_per_key(
        pages.select("url", *SNAPSHOT_ORDER, F.length("html").alias("html_chars")),
        ["url"],
        SNAPSHOT_ORDER,
        F.count_distinct("page_id").alias("snapshots"),
    )
    status = (
        F.when(~has_url(), "no_url")
        .when(F.isnull("page_id"), "not_saved")
        .when(F.col("html_chars") > 0, "found")
        .otherwise("no_html")
    )
    links = read_store(spark, data_dir, out_dir, "link_store")
    return (
        salted_join(links, latest_snapshots, ["url"], "link_id")
        .withColumns({"status": status, "snapshots": F.zeroifnull("snapshots")})
        .select(
            "link_id",
            "url",
            "status",
            "snapshots",
            "page_id",
            "fetched_at",
            "html_chars",
        )
    )
