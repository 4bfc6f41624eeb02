"""Tie-breaking and null handling on small tables with manually computed expected values."""

from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from pagestrata.cli import main
from pagestrata.clustering.agreement import adjusted_rand
from pagestrata.plans import (
    collection,
    documents,
    fetch_log,
    fitting,
    lines,
    saved_models,
)
from pagestrata.streaming.features import stream_assign_clusters
from tests.odd_rows import (
    EDGE_CASE_TABLES,
    at,
    centres,
    document,
    entry,
    with_row_numbers,
    table,
)
from tests.support import Tables, exported_text

# The five articles differ only in length, with mean 400 and sample standard deviation 200.
LENGTHS = {"a": 200, "b": 200, "c": 400, "d": 600, "e": 600, "stub": 100, "blank": None}
PENDING_DOCUMENTS = [
    ("a", 700, 1),
    ("new", 150, 1),
    (None, 300, 1),
    ("new", 50, 2),
    ("stub", 400, 2),
]
ATTEMPTS = table(
    "attempt_id run_id url started_at elapsed_s status error_text",
    (1, 1, entry("a"), at(0), 1.0, "ok", None),
    (2, 2, entry("a"), at(0), None, "timeout", None),
    (2, 2, entry("a"), at(0), None, "timeout", None),
    (3, 99, entry("a"), at(5), 1.0, "error", "reset"),
    (4, 1, entry("b"), at(0), 2.0, "error", None),
    (5, 2, entry("b"), at(0), 3.0, "ok", None),
    (6, 1, entry("c"), at(0), 2.0, "error", None),
)


def _model(name: str, *lengths: int) -> list[dict]:
    return centres(name, *((length, 0, 0, 0, 0, 0) for length in lengths))


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    stored = [
        document(entry(key), length, url_hash=key) for key, length in LENGTHS.items()
    ]
    pending = [
        document(None, n, url_hash=key, batch_id=batch)
        for key, n, batch in PENDING_DOCUMENTS
    ]
    urls = [entry("a"), entry("a"), entry("c"), entry("untried"), "", None]
    texts = [
        '{"page_length_chars": "101"}',
        '{"page_length_chars": 100}',
        "{}",
        "{",
        " ",
        None,
    ]
    return Tables.create(
        tmp_path_factory.mktemp("tiny"),
        feature_store=with_row_numbers(
            "store_id", [*stored, document(entry("untried"), 7)]
        ),
        scraped_features=with_row_numbers("doc_seq", pending),
        model_centres=[
            *_model("current", 300, 500),
            *_model("flipped", 600, 250, 9_000),
            *_model("lone", 400),
            *_model("other", 200, 500),
        ],
        scrape_runs=EDGE_CASE_TABLES["scrape_runs"],
        fetch_attempts=ATTEMPTS,
        link_store=with_row_numbers("link_id", [{"url": url} for url in urls]),
        feature_lines=with_row_numbers(
            "line_id", [{"file_name": "f", "line_text": t} for t in texts]
        ),
    ).path


def rows(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_equidistant_article_is_assigned_to_lowest_cluster_id(spark, tiny):
    result = saved_models.assign_saved_centres(spark, tiny).filter("url_hash = 'c'")
    assert result.collect() == [("c", 0, 0.25, 1, 0.25)]


def test_per_article_silhouette_scores(spark, tiny):
    result = rows(
        saved_models.article_silhouettes(spark, tiny), "url_hash", "silhouette"
    )
    assert dict(result) == approx({"a": 7 / 8, "b": 7 / 8, "c": 0, "d": 1, "e": 1})


def test_model_selection_breaks_silhouette_ties_by_smallest_k(spark, tiny):
    result = {
        row[0]: row[2:]
        for row in saved_models.evaluate_saved_models(spark, tiny).collect()
    }
    assert result["current"] == ([3, 2], approx(1.25), approx(0.75), True)
    assert result["flipped"] == ([2, 3, 0], approx(11 / 16), approx(0.75), False)
    assert result["lone"] == ([5], approx(4), None, False)


def test_equidistant_outliers_are_ordered_by_key(spark, tiny):
    result = saved_models.cluster_outliers(spark, tiny)
    assert rows(result, "cluster", "outlier_no", "url_hash", "error_share_pct") == [
        *((0, rank, key, approx(100 / 3)) for rank, key in enumerate("abc", 1)),
        *((1, rank, key, approx(50)) for rank, key in enumerate("de", 1)),
    ]


def test_counts_cluster_transitions_after_upsert(spark, tiny):
    result = saved_models.cluster_moves_after_upsert(spark, tiny)
    assert sorted(result.collect()) == [(-2, -1, 1), (-1, 0, 1), (0, 1, 1)]


def test_profiles_are_written_as_csv(spark, tiny, out):
    result = saved_models.cluster_profiles(spark, tiny, out, "other")
    assert rows(result, "cluster", "n", "share_pct") == [(0, 2, 40), (1, 3, 60)]
    header, first, second = exported_text(f"{out}/model_profiles").splitlines()
    assert header.startswith("cluster,page_length_chars,") and second.startswith(
        "1,533.33"
    )
    assert first == "0,200.0,0.0,0.0,0.0,0.0,0.0"


def test_agreement_ignores_cluster_ids_and_empty_clusters(spark, tiny):
    result = {
        row[:2]: row[2:]
        for row in saved_models.saved_model_agreement(spark, tiny).collect()
    }
    assert list(result) == list(
        combinations(["current", "flipped", "lone", "other"], 2)
    )
    assert result["current", "flipped"] == (5, 2, 2, 1)
    assert result["current", "lone"] == (5, 2, 1, 0)
    assert result["current", "other"] == (5, 2, 2, approx(1 / 6))


@pytest.mark.parametrize(
    "counts, index",
    [
        ([[0]], None),
        ([[1]], None),
        ([[9]], 1),
        ([[1, 0], [0, 1]], 1),
        ([[10**12, 10**12]], 0),
    ],
)
def test_adjusted_rand_index_edge_cases(counts, index):
    assert adjusted_rand(np.array(counts)) == index


def test_fitted_models_are_loaded_and_overwritten_by_name(spark, tiny, out):
    for name, k in [("mine", "2"), ("kept", "2"), ("mine", "3")]:
        assert main(["fit", name, "--k", k, "--data", tiny, "--out", out]) == 0
    k_by_model = dict(
        saved_models.evaluate_saved_models(spark, tiny, out)[
            "model_name", "k"
        ].collect()
    )
    assert (k_by_model["mine"], k_by_model["kept"], len(k_by_model)) == (3, 2, 6)
    fitted_df = spark.read.parquet(f"{out}/fit_save_and_assign/current")
    reassigned_df = fitting.fit_save_and_assign(spark, tiny, out, "mine", refit=False)
    batch_df = saved_models.assign_saved_centres(spark, tiny, out, "mine")
    stream_df = stream_assign_clusters(spark, tiny, out, "mine")
    columns = "url_hash", "cluster", "distance"
    assert rows(reassigned_df, *columns) == rows(fitted_df, *columns)
    assert rows(batch_df, *columns) == rows(
        fitted_df.filter("doc_seq IS NULL"), *columns
    )
    assert rows(stream_df, *columns) == rows(
        fitted_df.filter("doc_seq IS NOT NULL"), *columns
    )


def test_failure_streak_deduplicates_attempts_and_breaks_ties_by_id(spark, tiny):
    result = rows(
        fetch_log.retry_candidates(spark, tiny), "url", "attempts", "failures_in_a_row"
    )
    assert result == [(entry("a"), 3, 2), (entry("c"), 1, 1)]


def test_pairs_only_urls_fetched_with_both_wait_strategies(spark, tiny):
    result = fetch_log.paired_wait_outcomes(spark, tiny)
    assert rows(result, *result.columns[:3]) == [
        ("error", "ok", 1),
        ("ok", "timeout", 1),
    ]


def test_new_key_is_inserted_once_then_updated(spark, tiny):
    result = documents.upsert_batch_counters(spark, tiny)
    assert sorted(result.collect()) == [(1, 3, 1, 1, 1, 9), (2, 2, 0, 2, 0, 9)]


def test_coverage_counts_each_url_once(spark, tiny):
    result = collection.collection_coverage(spark, tiny).collect()
    assert result == [("a.example", 3, 2, 1, 1, 0, approx(100 / 3))]


def test_cleaning_accounts_for_every_line(spark, tiny):
    [row] = lines.cleaning_report(spark, tiny).collect()
    assert row[:6] == ("f", 6, 2, 1, 2, 1)
