"""Column expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_iso_timestamp(ts_col: str) -> Column:
    """Format a timestamp like ``2025-02-03T04:05:06.000700``, omitting the fraction if zero."""
    text = F.translate(F.col(ts_col).cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = F.year(ts_col), F.month(ts_col), F.day(ts_col), F.hour(ts_col)
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("bigint")
