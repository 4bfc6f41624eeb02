"""Helpers to parallelise expensive per-row expressions and avoid re-evaluating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_non_inlined_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters and projections.

    Catalyst inlines ordinary columns, which would re-parse the text for each reference. It does
    not inline the output of a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by ``partition_key`` only if there are fewer partitions than cores."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions, partition_key)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
