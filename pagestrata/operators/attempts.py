"""Counters and rates computed from the fetch attempt log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions.rates import rate

COUNT_COLUMNS = ("total", "success", "failures", "timeouts", "empty_fields")
COUNTER_COLUMNS = (*COUNT_COLUMNS, "total_time")
ERROR_RATE_COLUMNS = ("failure_rate", "timeout_rate", "empty_fields_rate")


def outcome_flags() -> list[Column]:
    """Derive ``ok``, ``timed_out`` and ``empty`` from ``status`` and ``paragraph_missing``."""
    is_ok = F.col("status") == "ok"
    return [
        is_ok.alias("ok"),
        (F.col("status") == "timeout").alias("timed_out"),
        (is_ok & F.col("paragraph_missing").eqNullSafe(True)).alias("empty"),
    ]


def outcome_counts() -> dict[str, Column]:
    """Return count aggregates over the outcome flags.

    Timeouts also count as failures, and attempts with empty fields also count as successes.
    """
    return {
        "total": F.count("*"),
        "success": F.count_if("ok"),
        "failures": F.count_if(~F.col("ok")),
        "timeouts": F.count_if("timed_out"),
        "empty_fields": F.count_if("empty"),
    }


def counter_aggregates() -> list[Column]:
    """Return the aggregates for ``COUNTER_COLUMNS``, treating a null elapsed time as 0."""
    aggregates = {**outcome_counts(), "total_time": F.zeroifnull(F.sum("elapsed_s"))}
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def outcomes(attempt_log: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only the columns needed for counting, to keep the deduplication shuffle small."""
    return attempt_log.select("attempt_id", *extra_cols, *outcome_flags(), "elapsed_s")


def run_counters(attempt_log: DataFrame) -> DataFrame:
    """Count distinct attempts per run. Join this instead of the log to avoid skew on large runs."""
    return (
        outcomes(attempt_log, "run_id")
        .distinct()
        .groupBy("run_id")
        .agg(*counter_aggregates())
    )


def with_rates(counters: DataFrame) -> DataFrame:
    """Add percentage and throughput columns computed from the counters."""
    return counters.withColumns(
        {
            "attempts": F.col("total"),
            "success_rate": rate("success", "total"),
            "failure_rate": rate("failures", "total"),
            "timeout_rate": rate("timeouts", "total"),
            "empty_fields_rate": rate("empty_fields", "total"),
            "avg_time_per_page": F.try_divide("total_time", "total"),
            "pages_per_minute": F.try_divide(60 * F.col("total"), "total_time"),
        }
    )
