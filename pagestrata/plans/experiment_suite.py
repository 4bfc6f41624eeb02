"""Run all six experiments, isolating failures so that one does not stop the others."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pagestrata.plans import processing_experiments, scraper_experiments
from pagestrata.sources.files import publishing
from pagestrata.sources.prepared import read_runs_with_counters, read_stored_articles
from pagestrata.sources.reports import logger, write_report
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint, output_folder, create_local_dataframe

EXPERIMENTS = (1, 2, 3, 4, 5, 6)

# Maps each scraper experiment to its comparison and the name of its headline metric.
_COMPARISONS = {
    1: (scraper_experiments.WAIT_STRATEGIES, "failure_drop"),
    2: (scraper_experiments.BROWSER_MODES, "speedup_pct"),
    3: (scraper_experiments.RATE_POLICIES, "speed_ratio"),
}
_OUTCOME_COLUMNS = {
    "experiment": "string",
    "status": "string",
    "headline": "double",
    "report_json": "string",
}


class InconclusiveExperimentError(ValueError):
    """Raised when an experiment has insufficient data to produce a result."""


@dataclass
class _ExperimentSuite:
    spark: SparkSession
    data_dir: str
    out_dir: str
    partition_counts: Sequence[int]

    @cached_property
    def runs(self) -> DataFrame:
        """Per-run counters, checkpointed so all scraper experiments share one scan of the log."""
        return checkpoint(read_runs_with_counters(self.spark, self.data_dir))

    def run(self, experiment_id: int) -> tuple[dict, float | None]:
        """Run an experiment and return its report and headline metric, if any."""
        if experiment_id in _COMPARISONS:
            comparison, metric_name = _COMPARISONS[experiment_id]
            report = comparison.report(self.runs)
            if report[metric_name] is None:
                raise InconclusiveExperimentError(
                    "a variant has no attempts or took no time"
                )
            return report, report[metric_name]
        if experiment_id == 4:
            documents = read_table(self.spark, self.data_dir, "scraped_features")
            report = processing_experiments.load_mode_report(documents)
            return report, float(report["simple_insert"]["duplicates_created"])
        articles = read_stored_articles(self.spark, self.data_dir, self.out_dir)
        if experiment_id == 5:
            report = processing_experiments.partition_report(
                articles, self.partition_counts
            )
        else:
            report = processing_experiments.scaling_report(articles)
        if not report["articles"]:
            raise InconclusiveExperimentError("the store holds no article to cluster")
        return report, None


def run_experiment_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiments: Sequence[int] = EXPERIMENTS,
    partition_counts: Sequence[int] = processing_experiments.PARTITION_COUNTS,
) -> DataFrame:
    """Run the selected experiments (default: all) and return each one's status and headline metric.

    Each successful report is written to ``experiment_<id>.json`` and included in ``summary.json``.
    Every run overwrites the entire ``experiments`` output directory.
    """
    if unknown := set(experiments) - set(EXPERIMENTS):
        raise ValueError(f"no such experiment: {sorted(unknown)}")
    out_dir = output_folder(spark, out_dir)
    suite = _ExperimentSuite(spark, data_dir, out_dir, partition_counts)
    outcomes = []
    summary = {}
    for experiment_id in experiments:
        name = f"experiment_{experiment_id}"
        try:
            report, metric = suite.run(experiment_id)
            summary[name] = report
        except Exception as error:
            logger.exception("%s failed", name)
            report, metric = {"error": f"{type(error).__name__}: {error}"}, None
        status = "ok" if name in summary else "failed"
        outcomes.append(
            dict(zip(_OUTCOME_COLUMNS, (name, status, metric, json.dumps(report))))
        )
    with publishing(spark, f"{out_dir}/experiments") as report_dir:
        for name, report in {**summary, "summary": summary}.items():
            write_report(spark, report_dir, name, report)
    return create_local_dataframe(spark, outcomes, _OUTCOME_COLUMNS)
