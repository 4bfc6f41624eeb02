"""Tests for raking (iterative proportional fitting) and sampling with the fitted probabilities."""

import random
from collections import Counter

import pytest

from pagestrata.llm import jobs, mixing
from pagestrata.workspace import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sample_folder,
    with_clashing_columns,
    split_words,
)

COLUMNS = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "n_tokens": "bigint",
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1], k=20_000)
    rows = [
        (
            doc_id,
            source,
            "x" if rng.random() < 0.5 + 0.2 * (source == "web") else "y",
            doc_id % 99,
        )
        for doc_id, source in enumerate(sources)
    ]
    return create_local_dataframe(
        spark, (dict(zip(COLUMNS, row)) for row in rows), COLUMNS
    )


def token_shares(rows, margin, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[margin]] += row.n_tokens * weight_fn(row)
    return {
        value: tokens / token_counts.total()
        for value, tokens in token_counts.items()
        if tokens
    }


def test_sample_meets_all_target_margins_and_token_budget(docs):
    targets = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": {"x": 0.4, "y": 0.6},
    }
    rows = mixing.sample_mixture(docs, targets, keep_share=0.3).collect()
    for margin, target in targets.items():
        assert token_shares(rows, margin, lambda row: row.probability) == pytest.approx(
            target, abs=1e-5
        )
        assert token_shares(rows, margin, lambda row: row.selected) == pytest.approx(
            target, abs=0.02
        )
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(0.3 * sum(row.n_tokens for row in rows))
    repartitioned_rows = mixing.sample_mixture(
        docs.repartition(7), targets, keep_share=0.3
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


def test_undersized_stratum_is_fully_sampled(docs):
    rows = mixing.sample_mixture(
        docs, {"source": {"web": 1, "books": 1}, "lang": 1.0}, 0.6
    ).collect()
    assert {
        row.probability for row in rows if row.source == "books" and row.n_tokens
    } == {1.0}
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.6 * sum(row.n_tokens for row in rows), rel=1e-4
    )


def test_distributed_fit_matches_local_fit(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 2)
    targets = {"source": {"web": 5, "books": 3, None: 4}, "lang": 0.5}
    local_probs = [
        row.probability
        for row in sorted(mixing.sample_mixture(docs, targets).collect())
    ]
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    distributed_probs = [
        row.probability
        for row in sorted(mixing.sample_mixture(docs, targets).collect())
    ]
    assert distributed_probs == pytest.approx(local_probs)


def test_preserves_input_columns_that_clash_with_internal_names(docs):
    input_df = with_clashing_columns(docs).withColumn("n_tokens", docs["doc_id"])
    mixed_df = mixing.sample_mixture(input_df, {"source": 1.0})
    assert mixed_df.columns == input_df.columns
    row = mixed_df.filter("doc_id = 1").first()
    assert (row.cell, row.weight, row.probability) == (
        "my cell",
        "my weight",
        pytest.approx(0.6),
    )


def test_preserves_edge_case_rows_and_never_selects_empty_texts(spark):
    rows = [*EDGE_CASE_TEXTS, {"text": "no id"}, {"text": "no id"}]
    result = mixing.mix_documents(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert len({row.selected for row in result if row.doc_id is None}) == 1
    for row in result:
        assert row.n_tokens == len(split_words(row.document.text))
        assert (row.probability > 0) == (row.n_tokens > 0)
        assert row.document.topic == "my topic"


def test_job_applies_temperature_exponent_to_each_margin(spark):
    rows = collect_by_doc_id(jobs.source_mixing(spark, sample_folder())).values()
    for margin, exponent in mixing.TARGETS.items():
        weights = {
            value: share**exponent
            for value, share in token_shares(rows, margin, bool).items()
        }
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert token_shares(rows, margin, lambda row: row.probability) == pytest.approx(
            expected, abs=1e-4
        )
