"""Tests for secret scanning against a regex reference. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagestrata.llm import jobs
from pagestrata.llm.secrets import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_candidate_rules,
    find_secrets,
)
from pagestrata.llm.trigrams import MATCH_ALL, build_trigram_index, build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

# Simplified base rules: find every match, then filter by minimum length.
SIMPLE_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]+", 32),
)
# Fake secrets, at least one per rule.
FAKE_SECRET_TEXTS = [
    "😀é PassWord = 'hunter2hunter2' and API_KEY:abcdefgh",
    "secret:token: abcdefghij token=short",
    f'token = "{"ab12" * 10}"',
    f"AKIA{'X' * 11} AKIA{'X' * 12} AKIAAKIA{'7' * 20}",
    f"{'f' * 31} {'f' * 32}g{'0' * 70}",
    "-----BEGIN RSA PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'z' * 20} AIza{'q' * 35}",
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ftp://someone:notreal@example.com",
    "toKen=abcdefghij",
]


def reference_spans(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(text, query):
    part_matches = (
        p in text if isinstance(p, str) else matches_query(text, p) for p in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


@settings(deadline=None, max_examples=150)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    extra_patterns = [
        "ab(cd|ef)+gh",
        "a?bcd*efg",
        "(abc|x)yz",
        "x(ab){2,}y",
        "abc(?=def)d",
        "[ab][cd]{4}é1",
    ]
    pattern = data.draw(
        st.sampled_from([rule.pattern for rule in RULES] + extra_patterns)
    )
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(text.lower(), build_trigram_query(pattern))


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "abc|x", r"\p{L}abc", "[a[bc]]def", "ab.cd"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_index_prunes_candidates(spark):
    texts = ["tok and ken but no more", "a ToKeN", "nothing", "AKIA"]
    candidates_df = find_candidate_rules(
        build_trigram_index(documents(spark, texts)), RULES
    )
    assert {row.doc_id: row.rules for row in candidates_df.collect()} == {
        1: [0],
        3: [1],
    }


def test_spans_match_full_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "ABCDEF",
        "0123abcdef",
        "é",
    ]
    texts = [*FAKE_SECRET_TEXTS, *EDGE_CASE_TEXTS, f"{'ab' * 16} " * 3_000]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    rows = [
        *texts,
        {"text": FAKE_SECRET_TEXTS[0]},
        {"doc_id": 0, "text": FAKE_SECRET_TEXTS[3]},
    ]
    result = find_secrets(with_clashing_columns(documents(spark, rows))).collect()
    rules = (*SIMPLE_RULES, *RULES[3:])
    inputs = [
        *enumerate(texts),
        (None, FAKE_SECRET_TEXTS[0]),
        (0, FAKE_SECRET_TEXTS[3]),
    ]
    actual = [(row.doc_id, [tuple(span) for span in row.spans]) for row in result]
    expected = [(doc_id, reference_spans(text, rules)) for doc_id, text in inputs]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_finds_secrets_when_all_rules_require_full_scan(spark):
    [row] = find_secrets(
        documents(spark, ["a 12"]), [SecretRule("digits", r"\d+")]
    ).collect()
    assert [tuple(span) for span in row.spans] == [("digits", 2, 4)]


def test_job_counts_and_hashes_base_rule_matches(spark):
    result = collect_by_doc_id(jobs.secret_scan(spark, sample_folder()))
    for doc in sample_rows():
        spans, row = reference_spans(doc["text"], SIMPLE_RULES), result[doc["doc_id"]]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized_spans.count(rule.kind) for rule in SIMPLE_RULES
        )
        assert set(serialized_spans.split(",")) - {""} <= set(row.spans.split(","))
