"""Percentage expressions for reports, guarded against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(
        100.0 * (F.col(numerator) if isinstance(numerator, str) else numerator),
        denominator,
    )


def rate(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of its total, or 0 if both are 0."""
    return percent(count_col, F.greatest(F.lit(1), total_col))
