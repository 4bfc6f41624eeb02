"""JSON summary reports written alongside job output."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from pagestrata.sources.files import write_text

logger = logging.getLogger("pagestrata")


def compute_totals(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute the named aggregates over all rows and return them as a dict."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def write_report(spark: SparkSession, out_dir: str, name: str, report: Mapping) -> None:
    """Log a report and write it to ``<out_dir>/<name>.json``."""
    logger.info("%s: %s", name, json.dumps(report, ensure_ascii=False))
    text = json.dumps(report, ensure_ascii=False, indent=2)
    write_text(spark, f"{out_dir}/{name}.json", text + "\n")
