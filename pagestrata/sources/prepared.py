"""Preprocessed input tables shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.operators.attempts import run_counters
from pagestrata.operators.cleaning import clean
from pagestrata.sources.stores import read_store
from pagestrata.sources.tables import read_table


def read_stored_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the feature store documents that are valid for clustering."""
    return clean(read_store(spark, data_dir, out_dir, "feature_store"))


def read_runs_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the settings of each experiment run with its fetch attempt counters."""
    runs = read_table(spark, data_dir, "scrape_runs").filter(F.isnotnull("experiment"))
    return run_counters(read_table(spark, data_dir, "fetch_attempts")).join(
        runs, "run_id"
    )
