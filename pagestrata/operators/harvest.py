"""Harvesting article links from paginated category listings.

Requests with the same start URL share one walk and one link numbering; each request then takes
links up to its target. A walk is extended in passes and stops once it has enough links, so it reads
fewer than four times the pages it needs, and reads each page only once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestrata.functions.html import (
    links_extractor,
    extract_html_fields,
    href_extractor,
)
from pagestrata.functions.urls import resolve_url, strip_fragment
from pagestrata.operators.chains import walk_chains
from pagestrata.operators.costly import ensure_min_partitions, with_non_inlined_column
from pagestrata.operators.keyed import (
    fan_out_join,
    first_per_key,
    last_per_key,
    salted_join,
)
from pagestrata.operators.ordered import with_running_total
from pagestrata.session import limit_batches
from pagestrata.workspace import write_scratch_table

# Article link selector, pagination link text, and default number of links per request.
MEMBER_LINKS = "#mw-pages .mw-category-group ul li a"
NEXT_PAGE_TEXT = "next page"
DEFAULT_TARGET = 250


def parse_listings(listing_pages: DataFrame) -> DataFrame:
    """Parse each listing into ``page_url``, ``fetched_at``, its member links and ``next_url``."""
    limit_batches(listing_pages.sparkSession)
    extractors = {
        "members": links_extractor(MEMBER_LINKS),
        "next_href": href_extractor(NEXT_PAGE_TEXT),
    }
    parsed = with_non_inlined_column(
        ensure_min_partitions(listing_pages, "url"),
        "found",
        extract_html_fields("html", extractors),
    )
    return parsed.select(
        F.col("url").alias("page_url"),
        "fetched_at",
        "found.members",
        F.zeroifnull(F.array_size("found.members")).alias("member_links"),
        strip_fragment(resolve_url(F.col("url"), F.col("found.next_href"))).alias(
            "next_url"
        ),
    )


def member_links(listings: DataFrame) -> DataFrame:
    """Explode ``members`` to one row per link, with 1-based position, title and absolute URL."""
    return listings.select("*", F.posexplode("members").alias("index", "link")).select(
        *(name for name in listings.columns if name != "members"),
        (F.col("index") + 1).alias("link_pos"),
        F.col("link.text").alias("title"),
        resolve_url(F.col("page_url"), F.col("link.href")).alias("url"),
    )


def get_pagination_edges(listings: DataFrame) -> DataFrame:
    """Return the next-page edges to follow, excluding those from pages without member links."""
    should_follow = (F.col("member_links") > 0) & F.isnotnull("next_url")
    return listings.filter(should_follow).select("page_url", "next_url")


def normalise_requests(
    requests: DataFrame, default_target: int = DEFAULT_TARGET
) -> DataFrame:
    """Strip the fragment from each ``start_url`` and apply the default ``target`` where null."""
    return requests.select(
        "request_id",
        strip_fragment(F.col("start_url")).alias("start_url"),
        F.coalesce("target_count", F.lit(default_target)).alias("target"),
    )


def _number_links(
    links: DataFrame, page_offsets: DataFrame, output_col: str = "link_no"
) -> DataFrame:
    """Number the links on each page, offset by that page's ``before`` count."""
    page_window = Window.partitionBy("start_url", "hop").orderBy("link_pos")
    joined = links.join(
        page_offsets.select("start_url", "hop", "before"), ["start_url", "hop"]
    )
    return joined.withColumn(
        output_col, F.col("before") + F.row_number().over(page_window)
    ).drop("before")


def _cumulative_link_counts(
    links: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    """Compute running link counts, excluding (``before``) and including (``so_far``) each page."""
    page_keys = dict.fromkeys(["start_url", "hop", "page_url", *order_by])
    link_counts = links.groupBy(*page_keys).count()
    link_counts = with_running_total(
        link_counts, partition_by, order_by, F.col("count"), "so_far"
    )
    return link_counts.withColumn("before", F.col("so_far") - F.col("count"))


def _bit_length(col_name: str) -> Column:
    return F.length(F.bin(col_name))


@dataclass(frozen=True)
class Harvest:
    """The walks for a set of requests. ``found`` holds each URL's first occurrence per walk."""

    requests: DataFrame
    listings: DataFrame
    walks: DataFrame
    found: DataFrame

    @classmethod
    def run(cls, requests: DataFrame, listings: DataFrame) -> "Harvest":
        """Walk from each start URL until its chain ends or its largest target is met.

        Expects the output of ``normalise_requests`` and the materialised output of
        ``parse_listings``.
        """
        starts = requests.groupBy("start_url").agg(F.max("target").alias("target"))
        starts = starts.filter(F.col("target") > 0)
        link_batches = []

        def harvest_pass(visits: DataFrame, num_visits: int) -> DataFrame:
            members = listings.select("page_url", "members")
            links = member_links(
                fan_out_join(visits, members, ["page_url"], "start_url", num_visits)
            )
            new_links = first_per_key(links, ["start_url", "url"], ["hop", "link_pos"])
            if link_batches:
                new_links = new_links.join(
                    reduce(DataFrame.union, link_batches),
                    ["start_url", "url"],
                    "left_anti",
                )
            if num_visits or not link_batches:
                link_batches.append(write_scratch_table(new_links))
            link_counts = (
                reduce(DataFrame.union, link_batches)
                .groupBy("start_url", "target")
                .count()
            )
            return link_counts.filter(F.col("count") >= F.col("target"))

        walks = walk_chains(starts, get_pagination_edges(listings), harvest_pass)
        return cls(
            requests,
            listings,
            walks,
            reduce(DataFrame.union, link_batches).drop("target"),
        )

    def links(self) -> DataFrame:
        """Return each request's first ``target`` links.

        The output columns are request_id, link_no, url, title and page_url.
        """
        # Bucket link_no into power-of-two bands so each request joins to fewer than twice the
        # links it keeps, regardless of other targets for the same start URL.
        requests = self.requests.filter(F.col("target") > 0)
        request_bands = requests.withColumn(
            "band", F.explode(F.sequence(F.lit(1), _bit_length("target")))
        )
        links = _number_links(
            self.found, _cumulative_link_counts(self.found, ["start_url"], ["hop"])
        )
        links = links.withColumn("band", _bit_length("link_no"))
        return (
            fan_out_join(request_bands, links, ["start_url", "band"], "request_id")
            .filter(F.col("link_no") <= F.col("target"))
            .select(
                "request_id", F.col("link_no").cast("int"), "url", "title", "page_url"
            )
        )

    def outcomes(self) -> DataFrame:
        """Return each request's stop reason, page and link counts, and last page URL."""
        stop_pages = _cumulative_link_counts(self.found, ["start_url"], ["hop"]).select(
            "start_url",
            F.explode(F.sequence(F.col("before") + 1, "so_far")).alias("target"),
            F.struct((F.col("hop") + 1).alias("pages"), "page_url").alias("met"),
        )
        targets = self.requests.select("start_url", "target").distinct()
        targets = targets.join(stop_pages, ["start_url", "target"], "left")
        targets = targets.join(self._chain_ends(), "start_url", "left")

        is_target_unmet = (F.col("target") > 0) & F.isnull("met")
        last_page = F.when(is_target_unmet, F.col("end")).otherwise(F.col("met"))
        links_kept = F.when(is_target_unmet, F.col("links")).otherwise(
            F.greatest("target", F.lit(0))
        )
        target_outcomes = targets.select(
            "start_url",
            "target",
            F.when(is_target_unmet, F.col("reason"))
            .otherwise("target")
            .alias("stop_reason"),
            F.zeroifnull(last_page["pages"]).alias("pages_read"),
            F.zeroifnull(links_kept).cast("int").alias("links_kept"),
            last_page["page_url"].alias("last_page_url"),
        )
        join_keys = ["start_url", "target"]
        return salted_join(
            self.requests, target_outcomes, join_keys, "request_id"
        ).drop(*join_keys)

    def _chain_ends(self) -> DataFrame:
        """Return each walk's stop reason, last saved page (``end``) and link count (``links``)."""
        pages = self.listings.select("page_url", "member_links", "next_url")
        page_exists = F.isnotnull("member_links")
        stop_reason = (
            F.when(~page_exists, "missing_page")
            .when(F.col("member_links") == 0, "no_links")
            .when(F.isnull("next_url"), "last_page")
            .otherwise("loop")
        )
        page_position = F.when(
            page_exists, F.struct((F.col("hop") + 1).alias("pages"), "page_url")
        )
        visits = self.walks.join(pages, "page_url", "left")
        visits = visits.select(
            "start_url", "hop", stop_reason.alias("reason"), page_position.alias("read")
        )
        last_visits = last_per_key(
            visits, ["start_url"], ["hop"], F.max("read").alias("end")
        )
        link_counts = self.found.groupBy("start_url").agg(F.count("*").alias("links"))
        return last_visits.select("start_url", "reason", "end").join(
            link_counts, "start_url", "left"
        )


def find_chain_heads(listings: DataFrame) -> DataFrame:
    """Return listings with no incoming next-page link as ``start_url``, ranked by URL."""
    next_pages = listings.select(F.col("next_url").alias("page_url")).distinct()
    heads = listings.join(next_pages, "page_url", "left_anti")
    return heads.select(
        F.col("page_url").alias("start_url"), F.col("page_url").alias("rank")
    )


def harvest_with_global_dedup(
    starts: DataFrame, listings: DataFrame, target: int | None = None
) -> DataFrame:
    """Harvest from distinct start URLs in ``rank`` order, deduplicating links across all of them.

    Returns url, start_url, link_no, title and page_url for the first ``target`` URLs, or for all
    if ``target`` is None. A page reachable from several start URLs is read only for the first.
    """
    if target is None:
        walks = walk_chains(starts, get_pagination_edges(listings))
    else:
        # A walk that reaches the target on its own also meets the global target, so it can stop.
        walks = Harvest.run(starts.withColumn("target", F.lit(target)), listings).walks
        walks = walks.join(starts, "start_url")
    visits = first_per_key(walks, ["page_url"], ["rank", "hop"])
    links = member_links(
        visits.join(listings.select("page_url", "members"), "page_url")
    )
    links = write_scratch_table(
        first_per_key(links, ["url"], ["rank", "hop", "link_pos"])
    )
    numbered_links = _number_links(
        links, _cumulative_link_counts(links, ["start_url"], ["hop"])
    )
    if target is not None:
        numbered_links = _number_links(
            numbered_links,
            _cumulative_link_counts(links, [], ["rank", "hop"]),
            "overall",
        )
        numbered_links = numbered_links.filter(F.col("overall") <= target)
    return numbered_links.select(
        "url", "start_url", F.col("link_no").cast("int"), "title", "page_url"
    )
