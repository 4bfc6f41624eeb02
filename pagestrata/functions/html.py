"""Extract fields from an HTML column using CSS selectors."""

import logging
from bisect import bisect
from collections.abc import Callable, Mapping
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pagestrata.functions.markup import SelectorMatcher, ParsedPage


class Extractor(NamedTuple):
    """A field's selectors, Arrow type and function to compute it from a page and its matches."""

    selectors: tuple[str, ...]
    data_type: pa.DataType
    take: Callable[..., object]


def count_extractor(selector: str) -> Extractor:
    """Count matches, including hidden ones; ``x:first y`` searches only the first ``x``."""
    scope, first_marker, rest = selector.partition(":first")
    if not first_marker:
        return Extractor((selector,), pa.int32(), lambda _, matches: len(matches))

    def count_in_first_scope(
        page: ParsedPage, scopes: list[int], matches: list[int]
    ) -> int:
        return (
            bisect(matches, page.end(scopes[0]) - 1) - bisect(matches, scopes[0])
            if matches
            else 0
        )

    return Extractor((scope, scope + rest), pa.int32(), count_in_first_scope)


def text_of(selector: str) -> Extractor:
    """Extract the visible text of the first match, or null if nothing matches."""

    def extract_first_text(page: ParsedPage, matches: list[int]) -> str | None:
        return page.text(matches[0]) if matches else None

    return Extractor((selector,), pa.string(), extract_first_text)


def text_length_extractor(selector: str) -> Extractor:
    """Extract the first match's visible text length in code points, or 0 if nothing matches."""
    return Extractor(
        (selector,),
        pa.int32(),
        lambda page, matches: len(matches and page.text(matches[0])),
    )


def texts_extractor(selector: str) -> Extractor:
    """Extract the visible text of every match, in document order."""
    return Extractor(
        (selector,),
        pa.list_(pa.string()),
        lambda page, matches: [*map(page.text, matches)],
    )


def links_extractor(selector: str) -> Extractor:
    """Extract the visible ``text`` and ``href`` of every match with an href, in document order."""

    def extract_links(page: ParsedPage, matches: list[int]) -> list[tuple]:
        return [
            (page.text(link), href) for link in matches if (href := page.href(link))
        ]

    link_type = pa.struct({"text": pa.string(), "href": pa.string()})
    return Extractor((selector,), pa.list_(link_type), extract_links)


def href_extractor(link_text: str) -> Extractor:
    """Extract the href of the first link with exactly this text, or null if missing or empty."""

    def extract_href(page: ParsedPage, links: list[int]) -> str | None:
        return (
            next(
                (page.href(link) for link in links if page.text(link) == link_text), ""
            )
            or None
        )

    return Extractor(("a",), pa.string(), extract_href)


def extract_html_fields(html_col: str, extractors: Mapping[str, Extractor]) -> Column:
    """Extract all fields into a struct in one pass per page; return null if parsing fails.

    Identical pages within a batch, such as duplicates and error pages, are parsed only once.
    """
    selectors = sorted(
        {
            selector
            for extractor in extractors.values()
            for selector in extractor.selectors
        }
    )
    result_type = pa.struct(
        {name: extractor.data_type for name, extractor in extractors.items()}
    )
    # Validate selectors on the driver so an invalid one fails here rather than in every task.
    SelectorMatcher(selectors)

    def extract_record(matcher: SelectorMatcher, html: pa.StringScalar) -> tuple | None:
        try:
            page, matches = matcher.scan(str(html.as_buffer(), errors="replace"))
            return tuple(
                extract(page, *map(matches.get, keys))
                for keys, _, extract in extractors.values()
            )
        except Exception:
            logging.getLogger("pagestrata").exception("a page could not be read")
            return None

    @F.arrow_udf(from_arrow_type(result_type))
    def extract_fields_udf(pages: pa.Array) -> pa.Array:
        encoded_pages = pages.dictionary_encode()
        # The matcher's cache grows as it scans pages, so limit its lifetime to one batch.
        with closing(SelectorMatcher(selectors)) as matcher:
            records = [
                extract_record(matcher, page) for page in encoded_pages.dictionary
            ]
        return pa.array(records, result_type).take(encoded_pages.indices)

    return extract_fields_udf(html_col)
