"""Streaming aggregations over fetch attempts.

Late and duplicate rows can arrive with unbounded delay, so there is no watermark: every attempt ID
stays in the disk-backed state store.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.times import hour_start
from pagestrata.functions.urls import site
from pagestrata.operators import attempts
from pagestrata.sources.tables import read_table, stream_table
from pagestrata.streaming.running import upsert_aggregates
from pagestrata.workspace import output_folder


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, as streaming ``dropDuplicates`` does not."""
    for batch in batches:
        yield batch.take(
            np.unique(batch["attempt_id"].to_numpy(), return_index=True)[1]
        )


def _stream_unique_attempts(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    outcomes = attempts.outcomes(
        stream_table(spark, data_dir, "fetch_attempts"), *extra_cols
    )
    return outcomes.mapInArrow(_drop_local_duplicates, outcomes.schema).dropDuplicates(
        ["attempt_id"]
    )


def stream_run_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scraper run's counters in the ``run_counters`` table."""
    runs = _stream_unique_attempts(spark, data_dir, "run_id", "started_at").groupBy(
        "run_id"
    )
    aggregates = runs.agg(
        *attempts.counter_aggregates(), F.max("started_at").alias("last_started_at")
    )
    counters = upsert_aggregates(
        aggregates, f"{output_folder(spark, out_dir)}/run_counters", "run_id"
    )
    enriched = counters.join(
        read_table(spark, data_dir, "scrape_runs"), "run_id", "left"
    )
    return enriched.select(
        "run_id", "experiment", *attempts.COUNTER_COLUMNS, "last_started_at"
    )


def stream_hourly_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain failure, timeout and empty-field rates per site and hour in ``hourly_rates``."""
    keys = ("site", "hour_start")
    outcomes = _stream_unique_attempts(
        spark, data_dir, site(), hour_start("started_at").alias("hour_start")
    )
    rates = attempts.with_rates(
        outcomes.groupBy(*keys).agg(*attempts.counter_aggregates())
    )
    rates = rates.select(*keys, "attempts", *attempts.ERROR_RATE_COLUMNS)
    return upsert_aggregates(
        rates, f"{output_folder(spark, out_dir)}/hourly_rates", *keys
    )
