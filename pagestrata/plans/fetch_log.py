"""Fetch log jobs: run statistics, retry candidates and sketch-based crawl metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.urls import site
from pagestrata.operators import attempts
from pagestrata.operators.keyed import bloom_prefilter, salted_join
from pagestrata.operators.statistics import approx_quantiles
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint_with_metrics

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
HLL_PRECISION = 14
# A frequent-items sketch of this size overcounts by at most 0.022% of the rows. A 0.075% threshold
# therefore reports every URL with at least 0.1% of rows, none below 0.05%, and at most 2,000 URLs.
TRACKED_URLS = 10_000
REPORTED_SHARE = 0.00075
REPORTED_URLS = 2_000
# Per-partition sketches are merged into this many intermediate groups before the final merge.
SKETCH_GROUPS = 128


def _read_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def _join_run_settings(
    fetch_log: DataFrame, runs: DataFrame, *setting_cols: str, how: str = "left"
) -> DataFrame:
    return salted_join(
        fetch_log, runs.select("run_id", *setting_cols), ["run_id"], "attempt_id", how
    )


def _attempt_order() -> Column:
    return F.struct("started_at", "attempt_id")


def scrape_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters, success and failure rates, and throughput for each scraper run.

    Includes runs without attempts, as well as attempts from unknown runs, for which ``registered``
    is false.
    """
    runs = read_table(spark, data_dir, "scrape_runs").withColumn(
        "registered", F.lit(True)
    )
    run_counts = attempts.run_counters(_read_fetch_attempts(spark, data_dir)).join(
        runs, "run_id", "full"
    )
    filled_counts = run_counts.fillna(
        {"registered": False, **dict.fromkeys(attempts.COUNTER_COLUMNS, 0)}
    )
    rate_cols = (
        "success_rate",
        "failure_rate",
        "avg_time_per_page",
        "pages_per_minute",
    )
    return attempts.with_rates(filled_counts).select(
        "run_id", "registered", *attempts.COUNT_COLUMNS, *rate_cols
    )


def paired_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each URL's latest outcome under basic waits against strict waits.

    Only URLs attempted under both strategies are included, to control for page differences. A
    successful fetch without a first paragraph has the outcome 'empty'.
    """
    runs = read_table(spark, data_dir, "scrape_runs").filter(
        F.col("experiment") == "waits"
    )
    wait_attempts = _join_run_settings(
        _read_fetch_attempts(spark, data_dir), runs, "strict_waits", how="inner"
    )
    outcome = (
        F.when(F.col("empty"), "empty").otherwise(F.col("status")).alias("outcome")
    )
    strategies = {"basic": ~F.col("strict_waits"), "strict": F.col("strict_waits")}
    latest_exprs = (
        F.max_by(
            F.struct(outcome, "elapsed_s"), F.when(condition, _attempt_order())
        ).alias(name)
        for name, condition in strategies.items()
    )
    pairs = (
        wait_attempts.select("*", *attempts.outcome_flags())
        .groupBy("url")
        .agg(*latest_exprs)
    )
    outcome_cols = (
        F.col(f"{name}.outcome").alias(f"{name}_outcome") for name in strategies
    )
    mean_exprs = (
        F.avg(f"{name}.elapsed_s").alias(f"mean_{name}_s") for name in strategies
    )
    complete_pairs = pairs.dropna(subset=list(strategies))
    return complete_pairs.groupBy(*outcome_cols).agg(
        F.count("*").alias("urls"), *mean_exprs
    )


def rates_by_site_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error rates and throughput by site and request delay, for tuning per-site delays.

    Attempts from unknown runs are included with null delays.
    """
    delay_cols = ("delay_min", "delay_max")
    fetch_log = _join_run_settings(
        _read_fetch_attempts(spark, data_dir),
        read_table(spark, data_dir, "scrape_runs"),
        *delay_cols,
    )
    grouped = (
        attempts.outcomes(fetch_log, "url", *delay_cols)
        .distinct()
        .groupBy(site(), *delay_cols)
    )
    counts = grouped.agg(
        *attempts.counter_aggregates(), F.count_distinct("url").alias("urls")
    )
    return attempts.with_rates(counts).select(
        "site",
        *delay_cols,
        "attempts",
        "urls",
        *attempts.ERROR_RATE_COLUMNS,
        "pages_per_minute",
    )


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs whose latest fetch failed, with consecutive failure counts, for a retry run.

    Uses two aggregations instead of a window, which would sort a hot URL's attempts in one task.
    """
    fetch_log = _read_fetch_attempts(spark, data_dir)
    sort_key = _attempt_order()
    latest = fetch_log.groupBy("url").agg(
        F.max_by(F.struct("status", "error_text", "started_at"), sort_key).alias(
            "last"
        ),
        F.max(F.when(F.col("status") == "ok", sort_key)).alias("last_ok"),
    )
    failed_urls = latest.filter(F.col("last.status") != "ok")
    failed_urls, metrics = checkpoint_with_metrics(failed_urls, urls=F.count("*"))
    fetch_log = bloom_prefilter(fetch_log, failed_urls, ["url"], metrics["urls"])
    history = salted_join(
        fetch_log, failed_urls.drop("last"), ["url"], "attempt_id", "inner"
    )
    in_streak = (F.isnull("last_ok") | (sort_key > F.col("last_ok"))).alias("in_streak")
    streaks = (
        history.select("url", "attempt_id", in_streak)
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("in_streak").alias("failures_in_a_row"),
        )
    )
    return failed_urls.join(streaks, "url").select(
        "url",
        F.col("last.status").alias("last_status"),
        F.col("last.error_text").alias("last_error"),
        F.col("last.started_at").alias("last_tried_at"),
        "attempts",
        "failures_in_a_row",
        F.col("last_ok.started_at").alias("last_ok_at"),
    )


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs fetched per site and day, merging daily sketches for the 'all' period.

    ``log_rows`` is exact. The estimate's standard error is below 1%.
    """
    day = F.col("started_at").cast("date").cast("string").alias("day")
    sketch = F.hll_sketch_agg(F.xxhash64("url"), HLL_PRECISION).alias("sketch")
    daily_sketches = (
        _read_fetch_attempts(spark, data_dir)
        .groupBy(site(), day)
        .agg(F.count("*").alias("rows"), sketch)
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array("day", F.lit("all")))
    )
    return period_sketches.groupBy("site", "period").agg(
        F.sum("rows").alias("log_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_urls"),
    )


def approx_fetch_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fetch latency for each scraper configuration.

    Failures are included, since timeouts make up much of the tail. ``n`` and ``max_s`` are exact.
    """
    setting_cols = ("headless", "strict_waits", "delay_min")
    timed_attempts = _read_fetch_attempts(spark, data_dir).filter(
        F.isnotnull("elapsed_s")
    )
    timed_attempts = _join_run_settings(
        timed_attempts, read_table(spark, data_dir, "scrape_runs"), *setting_cols
    )
    grouped = (
        timed_attempts.select("attempt_id", "elapsed_s", *setting_cols)
        .distinct()
        .groupBy(*setting_cols)
    )
    return grouped.agg(
        F.count("*").alias("n"),
        F.max("elapsed_s").alias("max_s"),
        *approx_quantiles("elapsed_s", 50, 90, 99),
    )


def approx_most_fetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently fetched URLs, shuffling only fixed-size sketches.

    Reports every URL with at least 0.1% of the log rows, and none with less than 0.05%.
    """
    fetch_log = _read_fetch_attempts(spark, data_dir).withColumn(
        "group", F.spark_partition_id() % SKETCH_GROUPS
    )
    sketches = fetch_log.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(url, {TRACKED_URLS})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty partitions do not emit a sketch of unknown type.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_URLS})").alias("sketch"),
        F.sum("rows").alias("log_rows"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {REPORTED_URLS})"))
    top_urls = merged.select(top_k.alias("url", "fetches"), "log_rows")
    return top_urls.filter(F.col("fetches") >= REPORTED_SHARE * F.col("log_rows"))
