"""Detect credentials in text using only built-in Spark functions.

Each rule's regex is converted to a Boolean trigram query. The postings of those trigrams are
intersected per document, and the regex runs only on documents that satisfy its query. A rule with
no required trigrams, such as a plain sequence of hex digits, runs on every document.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query
from pagestrata.operators.costly import with_non_inlined_column
from pagestrata.operators.keyed import bloom_left_join
from pagestrata.workspace import write_scratch_table_with_metrics


class SecretRule(NamedTuple):
    """A detection rule: a Java regex whose ``group`` must span at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Additional rules based on published credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]{4,}+@"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums of ``count`` values by doubling; appending each would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(count)) - 1), values, scan_step
    )


def _find_match_spans(rules: Sequence[SecretRule], rule_id: Column) -> Column:
    """Find one rule's match spans from the cumulative lengths of its matches and their gaps."""
    kind, pattern, min_length, group = (
        F.lit(list(field))[rule_id] for field in zip(*rules)
    )

    def to_span(match: Column) -> Column:
        return F.struct(
            (match["end"] - F.length(match["text"])).alias("start"),
            rule_id.alias("rule"),
            kind.alias("kind"),
            match["end"].alias("end"),
        )

    def locate_matches(texts: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(texts))
        lengths = F.zip_with(
            gaps, texts, lambda gap, text: F.length(gap) + F.length(text)
        )
        ends = _prefix_sums(lengths.cast("array<long>"), F.size(texts))
        matches = F.arrays_zip(
            texts, F.regexp_extract_all("text", pattern, group), ends
        )
        matches = matches.cast("array<struct<text: string, value: string, end: long>>")
        valid_matches = F.filter(
            matches, lambda match: F.length(match["value"]) >= min_length
        )
        return F.when(F.size(texts) > 0, F.transform(valid_matches, to_span))

    return _let(F.regexp_extract_all("text", pattern, 0), locate_matches)


def find_candidate_rules(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Intersect postings to list the indices of the ``rules`` that may match each doc_id."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    candidates = [
        F.when(
            query.holds(lambda trigram: F.array_contains("trigrams", trigram)), rule_id
        )
        for rule_id, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            "doc_id",
            F.array_compact(F.array(*candidates).cast("array<int>")).alias("rules"),
        )
        .filter(F.size("rules") > 0)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (kind, start, end) of the secrets in each row's text.

    A span covers the whole match as a zero-based, half-open range of code points. Spans are sorted
    by start, then by rule order. ``index`` may be a stored result of ``build_trigram_index(docs)``.

    Null text has no spans. Each row gets its own result, even with a duplicate doc_id. Rows with a
    null doc_id cannot use the index and are scanned with all rules. Other columns are ignored, and
    empty input produces an empty result.
    """
    candidates = find_candidate_rules(
        build_trigram_index(docs) if index is None else index, rules
    )
    candidates, metrics = write_scratch_table_with_metrics(
        candidates, rows=F.count("*")
    )
    all_ids = F.lit(list(range(len(rules))))
    unindexed_ids = [
        i
        for i, rule in enumerate(rules)
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    selected_ids = F.concat(
        F.lit(unindexed_ids).cast("array<int>"), F.coalesce("rules", F.array())
    )
    rule_ids = F.when(F.isnull("doc_id"), all_ids).otherwise(selected_ids)
    matches = F.flatten(
        F.array_compact(
            F.transform(rule_ids, lambda rule_id: _find_match_spans(rules, rule_id))
        )
    )
    spans = F.transform(
        F.sort_array(matches),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    texts = bloom_left_join(
        docs.select("doc_id", "text"), candidates, ["doc_id"], metrics["rows"]
    )
    return with_non_inlined_column(texts, "spans", spans).select("doc_id", "spans")
