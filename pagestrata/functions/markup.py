"""Match CSS selectors against an HTML page in a single pass over its tags.

Spark's string functions cannot track element nesting, so this parser runs in Python workers.
Selectors combine ``tag``, ``#id`` and ``.class`` with spaces, ``>`` and commas. Pages from the same
site share a similar structure, so transitions are memoised by parser state and tag.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import compress, count

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+"""
# Captures a tag, plus the text-only content of title and textarea elements. Comments, scripts,
# styles and truncated tags are matched but not captured.
_TOKEN = re.compile(
    rf"<(?:(?!(?:script|style|title|textarea)[\s/>])(/?[a-z]{_ATTRIBUTES})>"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|script.*?(?:</script(?=[\s/>])[^>]*>|\Z)|style.*?(?:</style(?=[\s/>])[^>]*>|\Z)"
    r"|(title.*?(?=</title|\Z)|textarea.*?(?=</textarea|\Z))"
    r"|[a-z].*|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
# SVG and MathML allow self-closing tags, including those that would otherwise start raw text.
_FOREIGN_ELEMENT = re.compile(
    r"<(svg|math)[\s>].*?(?:</\1|\Z)", re.DOTALL | re.IGNORECASE
)
_SELF_CLOSING_RAW_TAG = re.compile(
    r"<(title|style|script)(?:\s[^<>]*)?/>", re.IGNORECASE
)
_TAG_NAME = re.compile(r"/?[^\s/>]+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:;|!|$)", re.IGNORECASE)
_SELECTOR_STEP = re.compile(r"([\w-]+|\*)?((?:[#.][\w-]+)*)")

# Element groups from the HTML standard: void elements, and those that close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section "
    "summary table ul".split()
)
_TABLE_PART_TAGS = frozenset({"tbody", "tfoot", "thead", "tr", "td", "th"})
_LIST_SCOPE_TAGS = {"menu", "ol", "ul", "table"}
# Elements whose content is excluded from selector matching and visible text.
_INERT_TAGS = ("iframe", "template")
# Maps each tag to the open elements it closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ({"p"}, _BLOCK_TAGS | {"button"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt", "p"}, {"dl", "table"})),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (_TABLE_PART_TAGS, {"table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **{f"/{name}": ({name}, {"table"}) for name in _BLOCK_TAGS | _TABLE_PART_TAGS},
    "tr": ({"tr", "td", "th"}, {"table"}),
    "li": ({"li", "p"}, _LIST_SCOPE_TAGS),
    "/li": ({"li"}, _LIST_SCOPE_TAGS),
    "a": ({"a"}, _BLOCK_TAGS),
    **{f"/{name}": ({name}, ()) for name in _INERT_TAGS},
}
_TAG_CACHE_SIZE = 1 << 15


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode complete entities only, so ``&section=2`` in a URL is not parsed as ``&sect``."""
    return (
        unescape(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )


def _parse_attributes(tag: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    matches = reversed(_ATTRIBUTE.findall(tag)[1:])
    attrs = {
        key.lower(): double + single + unquoted
        for key, double, single, unquoted in matches
    }
    if "&" not in tag:
        return attrs
    return {
        key: _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
        for key, value in attrs.items()
    }


def _extract_visible_text(chunks: Iterable[str]) -> str:
    """Join the text between tags, decode entities once and collapse whitespace."""
    text = "".join([unescape(chunk) if "&" in chunk else chunk for chunk in chunks])
    text = (
        text.replace("\n", " ")
        .replace("\t", " ")
        .replace("\r", " ")
        .replace("\xa0", " ")
    )
    return re.sub("   *", " ", text).strip(" ")


class _AncestorIndex:
    """Ancestors indexed by tag name. Switching elements is linear in their tree distance."""

    def __init__(self):
        self._path, self._by_name = [], defaultdict(list)

    def innermost(self, element: "_Element", names: Iterable[str]) -> "_Element | None":
        """Return the nearest ancestor-or-self with one of the given tag names, or None."""
        path, pending = self._path, []
        while (depth := element.depth) and (
            depth > len(path) or path[depth - 1] is not element
        ):
            pending.append(element)
            element = element.parent
        while len(path) > depth:
            self._by_name[path.pop().name].pop()
        for element in reversed(pending):
            path.append(element)
            self._by_name[element.name].append(element)
        candidates = (stack[-1] for stack in map(self._by_name.get, names) if stack)
        return max(candidates, key=lambda candidate: candidate.depth, default=None)


class _Element(dict):
    """Parser state for an open element and its ancestors, with a cached transition per tag.

    A transition holds the new innermost element, the depth after closing elements, and the matched
    selector steps. Each step is a bit, set in ``armed`` once the preceding steps have matched.
    """

    __slots__ = (
        "name",
        "parent",
        "depth",
        "armed",
        "inherited",
        "visible",
        "foreign",
        "ancestry",
    )

    def __init__(
        self, name: str = "", parent=None, match_mask: int = 0, hidden: bool = False
    ):
        self.name, self.parent = name, parent
        if parent is None:
            self.depth = self.armed = self.inherited = 0
            self.visible = True
            self.foreign = False
            self.ancestry = _AncestorIndex()
            return
        self.depth = parent.depth + 1
        self.inherited = parent.inherited
        self.armed = (
            0
            if name in _INERT_TAGS
            else parent.armed & parent.inherited | match_mask << 1
        )
        self.visible = parent.visible and not hidden and name not in _INERT_TAGS
        self.foreign = parent.foreign or name in ("svg", "math")
        self.ancestry = parent.ancestry

    def __missing__(
        self, tag: tuple[str, int, bool, bool]
    ) -> tuple["_Element", int, int]:
        name, step_mask, hidden, self_closing = tag
        container = self._left_open_by(name)
        match_mask = container.armed & step_mask
        if name[0] == "/" or name in _VOID_TAGS:
            self[tag] = container, container.depth, match_mask
        elif container is not self:
            self[tag] = container[tag]
        else:
            child = _Element(name, self, match_mask, hidden)
            self[tag] = (
                self if self_closing and child.foreign else child,
                self.depth,
                match_mask,
            )
        return self[tag]

    def _left_open_by(self, name: str) -> "_Element":
        """Return the parent of the innermost element the tag closes, or self if none is in scope."""
        targets, boundaries = _IMPLIED_END_TAGS.get(
            name, ({name[1:]} if name[0] == "/" else (), _BLOCK_TAGS)
        )
        target = self.ancestry.innermost(self, targets) if targets else None
        if target is None:
            return self
        boundary = self.ancestry.innermost(self, (*boundaries, *_INERT_TAGS))
        return (
            self
            if boundary is not None and boundary.depth > target.depth
            else target.parent
        )


class ParsedPage:
    """A parsed HTML page. Each element is identified by the index of its start tag."""

    def __init__(self, tags: list[str], texts: list[str], transitions: list[tuple]):
        self._tags = tags
        self._texts = texts
        self._moves = transitions

    def end(self, start: int) -> int:
        """Return the index of the tag that closes an element, or the tag count if unclosed."""
        transitions = self._moves
        element, parent_depth, _ = transitions[start]
        if element.depth == parent_depth:
            return start
        for index in range(start + 1, len(transitions)):
            if transitions[index][1] <= parent_depth:
                return index
        return len(transitions)

    def text(self, start: int) -> str:
        """Return an element's visible text."""
        span = slice(start, self.end(start))
        visible = [transition[0].visible for transition in self._moves[span]]
        return _extract_visible_text(compress(self._texts[span], visible))

    def href(self, start: int) -> str | None:
        """Return an element's unresolved ``href`` with entities decoded."""
        return _parse_attributes(self._tags[start]).get("href")


class SelectorMatcher:
    """Matches a fixed set of CSS selectors against HTML pages."""

    def __init__(self, selectors: Sequence[str]):
        self._steps: list[set[str]] = []
        self._root = _Element()
        self._goals = {
            selector: sum(map(self._add_path, selector.split(",")))
            for selector in selectors
        }
        identifiers = {
            token[1:] for step in self._steps for token in step if token[0] in "#."
        }
        # Attribute parsing can be skipped for tags that contain none of these substrings.
        self._watched = re.compile("|".join([*identifiers, "none", "&#"]).lower())
        self._read_tag = lru_cache(_TAG_CACHE_SIZE)(self._parse_tag)
        self._plain_tag = lru_cache(_TAG_CACHE_SIZE)(self._tag)

    def _add_path(self, selector: str) -> int:
        self._root.armed |= 1 << len(self._steps)
        parts = [None, *re.split(r"\s*(>)\s*|\s+", selector.strip())]
        for child_combinator, step in zip(parts[::2], parts[1::2]):
            if not step or not (match := _SELECTOR_STEP.fullmatch(step)):
                raise ValueError(f"unsupported selector: {selector!r}")
            step_bit = 1 << len(self._steps)
            self._steps.append(
                {(match[1] or "*").lower(), *re.findall(r"[#.][\w-]+", match[2])}
            )
            self._root.inherited |= 0 if child_combinator else step_bit
        return step_bit

    def _tag(
        self, name: str, self_closing: bool, tokens: Iterable[str] = (), hidden=False
    ) -> tuple:
        tokens = {"*", name, *tokens} if name[0] != "/" else set()
        step_mask = sum(1 << i for i, step in enumerate(self._steps) if step <= tokens)
        return name, step_mask, hidden, self_closing

    def _parse_tag(self, tag: str | None) -> tuple[str, int, bool, bool]:
        """Parse a tag into its name, selector step bitmask, and hidden and self-closing flags.

        Comments and scripts are treated as no-op end tags.
        """
        lower_tag = (tag or "/!").lower()
        name = _TAG_NAME.match(lower_tag)[0]
        self_closing = lower_tag.endswith("/")
        if not self._watched.search(lower_tag):
            return self._plain_tag(name, self_closing)
        attrs = _parse_attributes(tag)
        classes = (
            "." + token for token in re.split("[ \t\n\f\r]", attrs.get("class", ""))
        )
        hidden = bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        return self._tag(
            name, self_closing, ["#" + attrs.get("id", ""), *classes], hidden
        )

    def scan(self, html: str) -> tuple[ParsedPage, dict[str, list[int]]]:
        """Return the parsed page and the elements matching each selector, in document order."""
        if "/>" in html and _SELF_CLOSING_RAW_TAG.search(html):
            html = _FOREIGN_ELEMENT.sub(
                lambda match: _SELF_CLOSING_RAW_TAG.sub(r"<\1></\1>", match[0]), html
            )
        parts = _TOKEN.split(html)
        tags = parts[1::3]
        raw_text_elements = parts[2::3]
        texts = parts[3::3]
        for index in compress(count(), raw_text_elements):
            tags[index], _, texts[index] = raw_text_elements[index].partition(">")
        transition, accept_mask = (self._root,), sum(self._goals.values())
        transitions = [
            transition := transition[0][tag] for tag in map(self._read_tag, tags)
        ]
        hits = [
            (start, entry[2])
            for start, entry in enumerate(transitions)
            if entry[2] & accept_mask
        ]
        matches = {
            selector: [
                start for start, match_mask in hits if match_mask & selector_mask
            ]
            for selector, selector_mask in self._goals.items()
        }
        return ParsedPage(tags, texts, transitions), matches

    def close(self) -> None:
        """Free cached tags and elements without waiting for a full garbage collection."""
        self._read_tag.cache_clear()
        self._plain_tag.cache_clear()
        stack = [self._root]
        while stack:
            element = stack.pop()
            stack.extend(transition[0] for transition in element.values())
            element.clear()
