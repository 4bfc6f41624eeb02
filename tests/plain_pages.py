"""Unoptimised reference page parsing: build a DOM tree for each page with Python's HTML parser."""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from pagestrata.schemas import PAGE_FIELDS
from tests.odd_rows import md5

VOID = {"br", "hr", "img", "input", "link", "meta", "wbr"}


class Element:
    def __init__(self, tag: str, attributes: dict, parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def ancestors(self) -> list["Element"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def fits(self, selector: str) -> bool:
        classes = (self.attributes.get("class") or "").split()
        simple_selectors = {
            self.tag,
            f"#{self.attributes.get('id')}",
            *(f".{name}" for name in classes),
        }
        return simple_selectors.issuperset(re.findall(r"[#.]?[\w-]+", selector))

    def matches(self, selector_parts: list[str]) -> bool:
        *prefix, last = selector_parts
        if not self.fits(last):
            return False
        if prefix[-1:] == [">"]:
            return self.parent.matches(prefix[:-1])
        return not prefix or any(
            ancestor.matches(prefix) for ancestor in self.ancestors()
        )

    def select(self, selector: str) -> list["Element"]:
        paths = [path.split() for path in selector.split(",")]
        return [
            element
            for element in self.descendants()
            if any(map(element.matches, paths))
        ]

    def is_hidden(self) -> bool:
        style = re.sub(r"\s", "", self.attributes.get("style") or "").lower()
        return self.tag in ("script", "style") or "display:none" in style.split(";")

    def raw_text(self) -> str:
        if self.is_hidden():
            return ""
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    def text(self) -> str:
        if any(ancestor.is_hidden() for ancestor in self.ancestors()):
            return ""
        return re.sub("[ \t\r\n\xa0]+", " ", self.raw_text()).strip(" ")

    def first_text(self, selector: str) -> str | None:
        return next((element.text() for element in self.select(selector)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", {}, None)

    def _close(self, tag: str, *boundaries: str) -> None:
        for element in [self.open, *self.open.ancestors()]:
            if element.tag == tag:
                self.open = element.parent
            if element.tag in (tag, *boundaries):
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "p"):
            self._close(tag, "ul", "ol", "table")
        element = Element(tag, dict(reversed(attrs)), self.open)
        self.open.children.append(element)
        if tag not in VOID:
            self.open = element

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self.open.children.append(data)


@cache
def tree(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    # Flush buffered plain text, but drop a truncated tag or comment, as a browser does.
    if not re.match("<(?!/?$)", builder.rawdata):
        builder.close()
    return builder.root


def status(html: str | None, ready_selector: str = "#content") -> str:
    return (
        "error"
        if html is None
        else "ok" if tree(html).select(ready_selector) else "timeout"
    )


@cache
def features(html: str | None) -> dict:
    if status(html) != "ok":
        return dict.fromkeys(PAGE_FIELDS)
    page = tree(html)
    infoboxes = page.select("table.infobox")
    return {
        "first_paragraph": (
            page.first_text("#mw-content-text .mw-parser-output > p") or ""
        )[:500],
        "page_length_chars": len(page.first_text("#mw-content-text") or ""),
        "num_sections": len(page.select("#mw-content-text h2, #mw-content-text h3")),
        "num_references": len(page.select(".references li")),
        "has_infobox": bool(infoboxes),
        "num_infobox_rows": len(infoboxes[0].select("tr")) if infoboxes else 0,
        "num_categories": len(page.select("#mw-normal-catlinks ul li")),
        "num_images": len(page.select("#mw-content-text img")),
    }


def in_order(pages: Iterable[dict]) -> list[dict]:
    """Deduplicate snapshots by page ID and sort them oldest first."""
    pages_by_id = {page["page_id"]: page for page in pages}
    return sorted(
        pages_by_id.values(), key=lambda page: (page["fetched_at"], page["page_id"])
    )


def current(pages: Iterable[dict]) -> dict[str, dict]:
    return {page["url"]: page for page in in_order(pages)}


def loaded_pages(pages: Iterable[dict]) -> dict[str, dict]:
    return {
        url: page
        for url, page in current(pages).items()
        if status(page["html"]) == "ok"
    }


def document(page: dict, title: str | None) -> dict:
    metadata = {"url_hash": md5(page["url"]), "title": title, "url": page["url"]}
    return {**metadata, "scraped_at": page["fetched_at"], **features(page["html"])}


def _resolve(base: str, href: str) -> str:
    return href if re.match(r"\w+:", href) else urljoin(base, href)


@cache
def members(url: str, html: str | None) -> list[dict]:
    anchors = tree(html).select("#mw-pages .mw-category-group ul li a")
    return [
        {"title": anchor.text(), "url": _resolve(url, anchor.attributes["href"])}
        for anchor in anchors
        if anchor.attributes.get("href")
    ]


@cache
def next_page(url: str, html: str | None) -> str | None:
    anchors = (
        anchor for anchor in tree(html).select("a") if anchor.text() == "next page"
    )
    href = next((anchor.attributes.get("href") for anchor in anchors), None)
    return _resolve(url, href).partition("#")[0] if href else None


def harvest(
    start_url: str, target_count: float, listings: dict
) -> tuple[str, list[str], list[dict]]:
    """Follow pagination and return the stop reason, visited URLs and deduplicated links."""
    url, visited, links_by_url = start_url.partition("#")[0], [], {}
    while len(links_by_url) < target_count:
        if url is None or url in visited or url not in listings:
            reason = (
                "last_page"
                if url is None
                else "loop" if url in visited else "missing_page"
            )
            return reason, visited, list(links_by_url.values())
        visited.append(url)
        if not members(url, listings[url]):
            return "no_links", visited, list(links_by_url.values())
        for link in members(url, listings[url]):
            if len(links_by_url) < target_count:
                links_by_url.setdefault(
                    link["url"], {"url": link["url"], **link, "page_url": url}
                )
        url = next_page(url, listings[url])
    return "target", visited, list(links_by_url.values())


def run_harvests(tables, default_target: int = 250) -> dict[int, tuple]:
    """Run every harvest request in the input tables, ordered by request ID."""
    listings = {page["url"]: page["html"] for page in tables.rows("listing_pages")}
    requests = sorted(
        tuple(request.values()) for request in tables.rows("harvest_requests")
    )
    return {
        request_id: harvest(
            start_url,
            default_target if target_count is None else target_count,
            listings,
        )
        for request_id, start_url, target_count in requests
    }
