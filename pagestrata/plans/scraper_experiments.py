"""Experiments 1 to 3, each comparing two scraper configurations using the fetch attempt log."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.operators.attempts import (
    COUNTER_COLUMNS,
    ERROR_RATE_COLUMNS,
    with_rates,
)
from pagestrata.schemas import Columns
from pagestrata.sources.prepared import read_runs_with_counters
from pagestrata.sources.reports import write_report
from pagestrata.workspace import cached, output_folder, create_local_dataframe


@dataclass(frozen=True)
class Comparison:
    """The definition of an experiment: its variants, metrics and derived findings.

    ``variants`` maps names to SQL predicates on a run's settings. ``findings`` maps names to SQL
    expressions that can reference ``<variant>.<measure>`` and earlier findings. ``wording``
    formats the conclusion, which is null unless both variants have a positive ``total_time``.
    """

    experiment: str
    variants: Mapping[str, str]
    measures: Sequence[str]
    findings: Mapping[str, str]
    wording: Callable[[Mapping], str]

    def report(self, runs_df: DataFrame) -> dict:
        """Return a nested dict of per-variant metrics, followed by the findings and conclusion."""
        totals = F.array(*map(self._totals, self.variants)).alias("variants")
        totals_df = runs_df.filter(F.col("experiment") == self.experiment).agg(totals)
        rates_df = with_rates(totals_df.select(F.inline("variants")))
        metrics = F.struct(*dict.fromkeys(["attempts", "total_time", *self.measures]))
        variant_metrics = {
            name: F.when(F.col("variant") == name, metrics) for name in self.variants
        }
        pivoted_df = rates_df.agg(
            *(F.max(value).alias(name) for name, value in variant_metrics.items())
        )
        finding_exprs = (F.expr(sql).alias(name) for name, sql in self.findings.items())
        results = pivoted_df.select("*", *finding_exprs).first().asDict(recursive=True)
        has_timings = all(results[name]["total_time"] > 0 for name in self.variants)
        conclusion = self.wording(results) if has_timings else None
        return {"experiment": self.experiment, **results, "conclusion": conclusion}

    def _totals(self, variant: str) -> Column:
        """Sum a variant's counters, defaulting to 0 if it has no runs."""
        filter_clause = f"FILTER (WHERE {self.variants[variant]})"
        sums = (
            F.expr(f"coalesce(sum({name}) {filter_clause}, 0)").alias(name)
            for name in COUNTER_COLUMNS
        )
        return F.struct(F.lit(variant).alias("variant"), *sums)

    def table(
        self,
        spark: SparkSession,
        report: dict,
        key_column: str,
        finding_columns: Columns,
    ) -> DataFrame:
        """Flatten a report to one row per variant, repeating the selected findings on each row."""
        metric_columns = {
            "attempts": "bigint",
            **dict.fromkeys(self.measures, "double"),
        }
        records = [
            {**report, **report[name], key_column: name} for name in self.variants
        ]
        return create_local_dataframe(
            spark, records, {key_column: "string", **metric_columns, **finding_columns}
        )


def _format_waits_conclusion(found: Mapping) -> str:
    reduction = (
        "failures by {failure_drop:.2f} points"
        if found["strict_helps"]
        else "no failures"
    )
    overhead = " They add {overhead_s:.2f}s per page ({overhead_pct:.1f}%)."
    return f"Strict waits cut {reduction}.{overhead if found['overhead_s'] > 0 else ''}".format_map(
        found
    )


WAIT_STRATEGIES = Comparison(
    experiment="waits",
    variants={"basic": "NOT strict_waits", "strict": "strict_waits"},
    measures=("failure_rate", "empty_fields_rate", "timeout_rate", "avg_time_per_page"),
    findings={
        "failure_drop": "basic.failure_rate - strict.failure_rate",
        "strict_helps": "failure_drop > 0",
        "overhead_s": "strict.avg_time_per_page - basic.avg_time_per_page",
        "overhead_pct": "CASE WHEN overhead_s > 0 AND basic.avg_time_per_page > 0 "
        "THEN 100 * overhead_s / basic.avg_time_per_page END",
    },
    wording=_format_waits_conclusion,
)

BROWSER_MODES = Comparison(
    experiment="browser",
    variants={"headless": "headless", "non_headless": "NOT headless"},
    measures=("failure_rate", "timeout_rate", "avg_time_per_page"),
    findings={
        "time_ratio": "try_divide(headless.avg_time_per_page, non_headless.avg_time_per_page)",
        "speedup_pct": "100 * (1 - time_ratio)",
        "difference_pct": "abs(speedup_pct)",
        "verdict": "CASE speedup_pct > 0 WHEN true THEN 'faster' WHEN false THEN 'slower' END",
    },
    wording="Headless mode is {difference_pct:.1f}% {verdict}.".format_map,
)

RATE_POLICIES = Comparison(
    experiment="rate",
    variants={
        "fast": "delay_min = 0.1D AND delay_max = 0.3D",
        "polite": "delay_min = 1.0D AND delay_max = 2.0D",
    },
    measures=("total_time", "pages_per_minute", *ERROR_RATE_COLUMNS),
    findings={
        "speed_ratio": "try_divide(fast.pages_per_minute, polite.pages_per_minute)",
        "extra_failures": "fast.failure_rate - polite.failure_rate",
    },
    wording=(
        "The fast policy has {speed_ratio:.2f}x the throughput "
        "and {extra_failures:z.2f} points more failures."
    ).format_map,
)


def compare_wait_strategies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure whether strict waits reduce failures and empty fields, and their time overhead.

    Returns one row per variant, both with the same findings. ``overhead_pct`` is null unless strict
    waits are slower.
    """
    report = WAIT_STRATEGIES.report(read_runs_with_counters(spark, data_dir))
    write_report(spark, output_folder(spark, out_dir), "experiment_1", report)
    finding_columns = {
        "failure_drop": "double",
        "strict_helps": "boolean",
        "overhead_pct": "double",
    }
    return WAIT_STRATEGIES.table(spark, report, "variant", finding_columns)


def compare_browser_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare time per page, timeouts and failures between headless and non-headless runs.

    ``verdict`` indicates whether headless runs are 'faster' or 'slower', by ``difference_pct``.
    """
    report = BROWSER_MODES.report(read_runs_with_counters(spark, data_dir))
    write_report(spark, output_folder(spark, out_dir), "experiment_2", report)
    finding_columns = {"difference_pct": "double", "verdict": "string"}
    return BROWSER_MODES.table(spark, report, "variant", finding_columns)


def compare_rate_policies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare throughput, failures and empty fields between two rate-limiting policies.

    The request delay is 0.1 to 0.3 s for 'fast' and 1 to 2 s for 'polite'; other runs are excluded.
    """
    report = RATE_POLICIES.report(read_runs_with_counters(spark, data_dir))
    write_report(spark, output_folder(spark, out_dir), "experiment_3", report)
    finding_columns = {"speed_ratio": "double", "extra_failures": "double"}
    return RATE_POLICIES.table(spark, report, "policy", finding_columns)


def experiment_conclusions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a text summary of each scraper experiment, with rounded metrics.

    The log is read once for all three. ``conclusions.json`` also contains the unrounded metrics.
    """
    with cached(read_runs_with_counters(spark, data_dir)) as runs_df:
        reports = [
            comparison.report(runs_df)
            for comparison in (WAIT_STRATEGIES, BROWSER_MODES, RATE_POLICIES)
        ]
    reports_by_experiment = {report["experiment"]: report for report in reports}
    write_report(
        spark, output_folder(spark, out_dir), "conclusions", reports_by_experiment
    )
    return create_local_dataframe(
        spark, reports, {"experiment": "string", "conclusion": "string"}
    )
