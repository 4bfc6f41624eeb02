"""Tests for the benchmark experiments, their reports and the experiment suite."""

import json
from pathlib import Path
from unittest import mock

import pytest
from pytest import approx

from pagestrata.plans import processing_experiments as experiments
from pagestrata.plans import scraper_experiments, scraper_experiments_sql
from pagestrata.plans.experiment_suite import run_experiment_suite
from tests import plain_clusters as plain
from tests.odd_rows import EDGE_CASE_TABLES, with_row_numbers, table
from tests.support import Tables, only, collect_records, report


def test_repeated_insert_duplicates_rows_but_upsert_does_not(spark, tables, out):
    keys = [row["url_hash"] for row in tables.rows("scraped_features")]
    distinct_count = len(set(keys) - {None})
    rows = experiments.compare_load_modes(spark, tables.path, out).collect()
    assert [row[:5] for row in rows] == [
        ("simple_insert", len(keys), 2 * len(keys), len(keys), 0),
        ("upsert", distinct_count, distinct_count, 0, keys.count(None)),
    ]
    assert all(row.seconds_1 > 0 and row.seconds_2 > 0 for row in rows)
    assert report(out, "experiment_4")["upsert"]["count_2"] == distinct_count


def test_partition_count_changes_task_count_but_not_results(spark, tables, out):
    low, high = collect_records(
        experiments.compare_partition_counts(spark, tables.path, out, [2, 8])
    )
    assert (low["partitions"], high["partitions"]) == (2, 8)
    assert low["seconds"] > 0 and high["seconds"] > 0
    assert only(low, "k", "silhouette") == approx(only(high, "k", "silhouette"))
    assert (high["tasks"] > low["tasks"] > 0) == bool(
        report(out, "experiment_5")["articles"]
    )


def test_scaling_modes(spark, tables, out):
    raw = plain.feature_matrix(plain.stored_articles(tables))
    scaled = plain.standardise(raw)
    rows = collect_records(experiments.compare_scaling_modes(spark, tables.path, out))
    for mode, points in {"with_scaling": scaled, "without_scaling": raw}.items():
        fits = [row for row in rows if row["mode"] == mode]
        assert [fit["k"] for fit in fits] == [2, 3, 4, 5]
        for fit in fits:
            centroids = (
                fit["centres"]
                if points is raw
                else plain.standardise(fit["centres"], raw)
            )
            clusters, _ = plain.nearest(points, centroids)
            plain.assert_good_clusters(
                points, clusters, fit["k"], at_home=0.95, excess=1.75
            )
            assert fit["silhouette"] == approx(plain.mean_silhouette(points, clusters))
            assert fit["silhouette_scaled"] == approx(
                plain.mean_silhouette(scaled, clusters)
            )
        best = max(
            fits, key=lambda fit: -2 if fit["silhouette"] is None else fit["silhouette"]
        )
        assert [fit for fit in fits if fit["is_best"]] == [best]
        assert report(out, "experiment_6")[mode]["best_k"] == best["k"]


def test_wait_strategy_comparison_writes_nested_report(spark, odd, out):
    basic, strict = scraper_experiments.compare_wait_strategies(
        spark, odd.path, out
    ).collect()
    wait_report = report(out, "experiment_1")
    assert wait_report["basic"]["attempts"] == basic.attempts
    assert wait_report["strict"]["failure_rate"] == strict.failure_rate
    assert wait_report["failure_drop"] == basic.failure_drop


def test_browser_mode_and_rate_policy_comparisons_write_reports(spark, odd, out):
    headless, _ = scraper_experiments.compare_browser_modes(
        spark, odd.path, out
    ).collect()
    _, polite = scraper_experiments.compare_rate_policies(
        spark, odd.path, out
    ).collect()
    browser = report(out, "experiment_2")
    rate = report(out, "experiment_3")
    assert browser["headless"]["avg_time_per_page"] == headless.avg_time_per_page
    assert (browser["verdict"], rate["speed_ratio"]) == (
        headless.verdict,
        polite.speed_ratio,
    )
    assert rate["polite"]["pages_per_minute"] == polite.pages_per_minute


@pytest.mark.parametrize(
    "first, second, sentences",
    [
        (
            [("ok", 1.0), ("error", 2.0), ("ok", None)],
            [("ok", 1.75)],
            [
                "Strict waits cut failures by 33.33 points. They add 0.75s per page (75.0%).",
                "Headless mode is 42.9% faster.",
                "The fast policy has 1.75x the throughput and 33.33 points more failures.",
            ],
        ),
        (
            [("ok", 2_000.0)],
            [("timeout", 1.0)],
            [
                "Strict waits cut no failures.",
                "Headless mode is 199900.0% slower.",
                "The fast policy has 0.00x the throughput and -100.00 points more failures.",
            ],
        ),
        ([("ok", None)], [("ok", 1.0)], [None] * 3),
        ([("ok", 1.0)], [], [None] * 3),
    ],
)
def test_conclusions(spark, tmp_path, out, first, second, sentences):
    attempts_by_run = {1: first, 2: second, 4: first, 5: second, 6: first, 7: second}
    log = [
        (run_id, *attempt)
        for run_id, attempts in attempts_by_run.items()
        for attempt in attempts
    ]
    log = with_row_numbers("attempt_id", table("run_id status elapsed_s", *log))
    inputs = Tables.create(
        tmp_path,
        scrape_runs=EDGE_CASE_TABLES["scrape_runs"],
        fetch_attempts=log + log[:2],
    )
    rows = scraper_experiments.experiment_conclusions(spark, inputs.path, out).collect()
    assert rows == list(zip(("waits", "browser", "rate"), sentences))
    assert [
        entry["conclusion"] for entry in report(out, "conclusions").values()
    ] == sentences


def test_suite_headline_metrics_and_summary(spark, tables, out):
    waits = tables.sql(scraper_experiments_sql.COMPARE_WAIT_STRATEGIES)[0]
    browser = tables.sql(scraper_experiments_sql.COMPARE_BROWSER_MODES)[0]
    rate = tables.sql(scraper_experiments_sql.COMPARE_RATE_POLICIES)[0]
    speedup = browser["difference_pct"]
    expected_metrics = [
        waits["failure_drop"],
        -speedup if browser["verdict"] == "slower" else speedup,
        rate["speed_ratio"],
        len(tables.rows("scraped_features")),
    ]
    has_articles = bool(plain.stored_articles(tables))
    expected_ok = [
        *(value is not None for value in expected_metrics),
        has_articles,
        has_articles,
    ]

    rows = run_experiment_suite(spark, tables.path, out).collect()
    assert [row.experiment for row in rows] == [f"experiment_{n}" for n in range(1, 7)]
    assert [row.headline for row in rows] == approx([*expected_metrics, None, None])
    assert [row.status for row in rows] == [
        "ok" if ok else "failed" for ok in expected_ok
    ]
    reports = {
        row.experiment: json.loads(row.report_json)
        for row in rows
        if row.status == "ok"
    }
    export_dir = Path(out, "experiments/current")
    assert report(export_dir, "summary") == reports
    assert {file.stem for file in export_dir.glob("experiment_*.json")} == set(reports)


def test_suite_continues_after_failure_and_drops_stale_report(spark, odd, out):
    run_experiment_suite(spark, odd.path, out, [4])
    with mock.patch.object(
        experiments, "load_mode_report", side_effect=OSError("disk full")
    ):
        failed, passed = run_experiment_suite(spark, odd.path, out, [4, 1]).collect()
    assert (failed.status, passed.status) == ("failed", "ok")
    assert "disk full" in failed.report_json
    assert list(report(out, "experiments/current/summary")) == ["experiment_1"]
    assert not Path(out, "experiments/current/experiment_4.json").exists()


def test_rejects_unknown_experiment(spark, odd):
    with pytest.raises(ValueError, match="no such experiment"):
        run_experiment_suite(spark, odd.path, experiments=[7])
