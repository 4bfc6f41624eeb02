"""Check that approximate aggregates stay within their documented error bounds."""

from collections import Counter, defaultdict

from pytest import approx

from pagestrata.plans import features, fetch_log
from pagestrata.schemas import FEATURES
from tests import odd_rows
from tests import plain_clusters as plain
from tests.support import Tables, collect_records, site_of


def _assert_quantiles(row: dict, values: list[float], *percentiles: int) -> None:
    assert row["n"] == len(values)
    for percentile in percentiles:
        estimate, quantile = row[f"p{percentile}"], percentile / 100
        assert estimate in (values or [None])
        assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
            values
        )


def _assert_frequent_urls(spark, tables: Tables) -> None:
    exact_counts = Counter(row["url"] for row in tables.rows("fetch_attempts"))
    total = exact_counts.total()
    rows = fetch_log.approx_most_fetched_urls(spark, tables.path).collect()
    assert {row.url for row in rows} >= {
        url for url, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.log_rows == total
        assert exact_counts[row.url] >= 0.0005 * total
        assert row.fetches == approx(exact_counts[row.url], abs=0.0005 * total)


def test_distinct_urls(spark, tables):
    groups = defaultdict(list)
    for attempt in tables.rows("fetch_attempts"):
        for period in (attempt["started_at"].date().isoformat(), "all"):
            groups[site_of(attempt["url"]), period].append(attempt["url"])
    rows = fetch_log.approx_distinct_urls(spark, tables.path).collect()
    assert Counter((row.site, row.period) for row in rows) == Counter(groups.keys())
    for row in rows:
        urls = groups[row.site, row.period]
        assert row.log_rows == len(urls)
        assert row.distinct_urls == approx(len(set(urls)), rel=0.05, abs=2)


def test_fetch_time_percentiles(spark, tables):
    group_cols = ("headless", "strict_waits", "delay_min")
    runs = {run["run_id"]: run for run in tables.rows("scrape_runs")}
    groups = defaultdict(dict)
    for attempt in tables.rows("fetch_attempts"):
        if attempt["elapsed_s"] is not None:
            group_key = tuple(map(runs.get(attempt["run_id"], {}).get, group_cols))
            groups[group_key][attempt["attempt_id"]] = attempt["elapsed_s"]
    rows = collect_records(fetch_log.approx_fetch_time_percentiles(spark, tables.path))
    assert len(rows) == len(groups)
    for row in rows:
        durations = list(groups[tuple(map(row.get, group_cols))].values())
        assert row["max_s"] == max(durations)
        _assert_quantiles(row, durations, 50, 90, 99)


def test_feature_quantiles(spark, tables):
    rows = collect_records(features.approx_feature_quantiles(spark, tables.path))
    assert [row["feature"] for row in rows] == list(FEATURES)
    for row, values in zip(rows, plain.feature_matrix(plain.stored_articles(tables)).T):
        _assert_quantiles(row, values.tolist(), 25, 50, 75, 99)


def test_most_fetched_urls(spark, tables):
    _assert_frequent_urls(spark, tables)


def test_most_fetched_urls_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    inputs = Tables.create(tmp_path)
    for file_index in range(4):
        rare = [f"{file_index}/{i}" for i in range(40_000)]
        frequent = [f"often/{count}" for count in range(10, 60) for _ in range(count)]
        inputs.add(
            "fetch_attempts",
            [{"url": odd_rows.entry(name)} for name in frequent + rare],
        )
    _assert_frequent_urls(spark, inputs)
