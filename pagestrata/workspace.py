"""Shared storage for intermediate results, and helpers for materializing and caching DataFrames."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagestrata.schemas import Columns, to_ddl
from pagestrata.sources.files import temporary_folder


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pagestrata-"))
    return configured_dir or sc.getCheckpointDir()


def _workspace_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/pagestrata"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    return out_dir or f"{_workspace_root(spark)}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that provides a temporary folder on shared storage."""
    return temporary_folder(spark, _workspace_root(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet under ``folder`` or the shared folder, and read it back.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics. A
    checkpoint inherits the optimizer's size estimate, which iterative self-joins inflate into an
    integer so large that query planning stalls.
    """
    spark = rows.sparkSession
    path = f"{folder or _workspace_root(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action computes without an extra scan.

    Do not add a shuffle downstream: retried tasks are only guaranteed to be counted exactly once
    in a job's final stage.
    """
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute the named metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def write_scratch_table_with_metrics(
    rows: DataFrame, folder: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write a scratch table and compute the named metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return write_scratch_table(rows, folder), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within a ``with`` block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], columns: Columns
) -> DataFrame:
    """Create a small driver-local DataFrame that can be read without launching tasks."""
    schema = StructType.fromDDL(to_ddl(columns))
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
