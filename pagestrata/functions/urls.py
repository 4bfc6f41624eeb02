"""Column expressions for URLs. Case and percent-encoding are not normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"


def has_url() -> Column:
    """Check that the ``url`` column is neither null nor empty."""
    return F.isnotnull("url") & (F.col("url") != "")


def url_hash() -> Column:
    """Compute the document key: the lowercase hex MD5 of the ``url`` column."""
    return F.md5("url").alias("url_hash")


def site() -> Column:
    """Extract the text between the first ``://`` in ``url`` and the next slash; null if no ``://``."""
    sep_pos = F.instr("url", "://")
    return F.when(
        sep_pos > 0, F.substring_index(F.substr("url", sep_pos + 3), "/", 1)
    ).alias("site")


def strip_fragment(url: Column) -> Column:
    """Remove the ``#fragment`` from a URL."""
    return F.substring_index(url, "#", 1)


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return (
        F.when(segment.isin("..", "../"), F.regexp_replace(path, "(?<=/)[^/]*/$", ""))
        .when(segment.isin(".", "./"), path)
        .otherwise(F.concat(path, segment))
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to produce an absolute URL."""
    origin = F.regexp_extract(base_url, f"^{_SCHEME}//[^/?#]*", 0)
    base_dir = F.concat(
        F.lit("/"), F.regexp_extract(base_url, f"^{_SCHEME}//[^/?#]*/([^?#]*/)", 1)
    )
    segments = F.split(F.regexp_extract(href, "^[^?#]*", 0), "(?<=/)")
    path = F.aggregate(segments, base_dir, _apply_path_segment)
    return (
        F.when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base_url, f"^{_SCHEME}", 0), href),
        )
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.rlike(f"^{_SCHEME}"), href)
        .when(href.startswith("#"), F.concat(strip_fragment(base_url), href))
        .when(
            href.startswith("?"),
            F.concat(F.regexp_extract(base_url, "^[^?#]*", 0), href),
        )
        .otherwise(F.concat(origin, path, F.regexp_extract(href, "(?s)[?#].*", 0)))
    )
