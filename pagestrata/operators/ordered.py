"""Running totals and lag over groups that may be too large for one task.

A window processes a whole group in one task. These operators range-partition the rows into slices
of roughly equal size, run the window within each slice, and carry one value across each boundary.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagestrata.workspace import checkpoint


def _with_slice_prefixes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_agg: Column,
    combine: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Add ``_carried``, the combined aggregates of the group's preceding slices.

    Also returns the window spec to use within each slice.
    """
    # Range boundaries come from sampling, so checkpoint to keep them stable across both uses.
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]
    # This window processes only one row per slice of a group, rather than all the group's rows.
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes = (
        sliced.groupBy(*slice_keys)
        .agg(slice_agg.alias("_summary"))
        .select(*slice_keys, combine("_summary").over(prefix_window).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    # Safe to broadcast: only one group can span each boundary, so there are fewer rows than slices.
    return sliced.join(F.broadcast(prefixes), slice_keys, "left"), slice_window


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group. Keys must not be null."""
    sliced, slice_window = _with_slice_prefixes(df, keys, order_by, F.sum(value), F.sum)
    running_total = F.sum(value).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.withColumn(output_col, running_total + F.zeroifnull("_carried")).drop(
        "_slice", "_carried"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the group's preceding row, or null. Keys must not be null."""
    values = F.struct(*columns)
    sliced, slice_window = _with_slice_prefixes(
        df, keys, order_by, F.max_by(values, F.struct(*order_by)), F.last
    )
    previous = F.coalesce(F.lag(values).over(slice_window), "_carried")
    return sliced.withColumn("previous", previous).drop("_slice", "_carried")
