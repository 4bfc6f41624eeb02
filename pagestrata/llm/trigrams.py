"""Build a trigram index over texts and convert regular expressions to Boolean trigram queries.

A trigram is three consecutive UTF-8 bytes of the lowercased text. Any text that matches a pattern
also satisfies the pattern's query, so the index prefilters a search with no false negatives.
"""

import operator
import re
from collections.abc import Callable, Iterable
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limit on the number of literal strings that a subpattern is expanded into.
_MAX_EXPANSIONS = 12
# Java and Python parse these differently: class intersections and unions, \v and octal escapes.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]")


class Query(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*sets)

    def holds(self, contains: Callable[[str], Column]) -> Column:
        """Convert the query to a Boolean column, using ``contains`` to test for each trigram."""
        predicates = [
            contains(p) if isinstance(p, str) else p.holds(contains) for p in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates or [F.lit(True)],
        )


MATCH_ALL = Query(True, ())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(known)
    )


def _expand_char_class(members: list) -> set[str] | Query:
    """Expand a small ASCII character class to lowercase literals, or return ``MATCH_ALL``."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    code_ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if any(last > 127 for _, last in code_ranges):
        return MATCH_ALL
    chars = {
        chr(code).lower()
        for first, last in code_ranges
        for code in range(first, last + 1)
    }
    return chars if len(chars) <= _MAX_EXPANSIONS else MATCH_ALL


def _analyse_sequence(nodes: Iterable) -> set[str] | Query:
    """Concatenate adjacent expansions up to the expansion limit, and AND the resulting groups."""
    required, expansions = [], {""}
    for result in map(_analyse_node, nodes):
        if isinstance(result, Query):
            required += [_as_query(expansions), result]
            expansions = {""}
        elif len(expansions) * len(result) > _MAX_EXPANSIONS:
            required.append(_as_query(expansions))
            expansions = result
        else:
            expansions = {prefix + suffix for prefix in expansions for suffix in result}
    return _all_of([*required, _as_query(expansions)]) if required else expansions


def _analyse_node(node: tuple) -> set[str] | Query:
    """Expand a regex node to a small set of literals, or return a query all its matches satisfy."""
    match node:
        case syntax.LITERAL, _:
            return _expand_char_class([node])
        case syntax.IN, members:
            return _expand_char_class(members)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.SUBPATTERN, (*_, inner):
            return _analyse_sequence(inner)
        case syntax.BRANCH, (_, branches):
            alternatives = [_analyse_sequence(branch) for branch in branches]
            if any(isinstance(alternative, Query) for alternative in alternatives):
                return _any_of(map(_as_query, alternatives))
            return set().union(*alternatives)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyse_node((syntax.BRANCH, (None, [[], inner])))
            required = _analyse_sequence([*inner] * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
    return MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Build a pattern's trigram query, or return ``MATCH_ALL`` if no required trigram is found."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per distinct (``trigram``, ``doc_id``) pair.

    Trigram filters are pushed down below the shuffle, so a search builds only the posting lists it
    reads. Store the index sorted by trigram to serve many searches from a single pass.
    """
    texts = docs.select("doc_id", F.lower("text").cast("binary").alias("bytes"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    trigram = F.substring("bytes", F.col("start"), 3).cast("string")
    return (
        texts.withColumn("start", F.explode(starts))
        .select(trigram.alias("trigram"), "doc_id")
        .distinct()
    )
