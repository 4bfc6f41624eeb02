"""Human-readable labels for groups of articles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def profile_label() -> Column:
    """Label a group by its mean feature values, using the first matching rule."""
    page_length = F.col("page_length_chars")
    num_references = F.col("num_references")
    return (
        F.when((page_length > 10_000) & (num_references > 30), "extensive")
        .when((page_length < 3_000) & (num_references < 10), "short")
        .when(F.col("num_infobox_rows") > 10, "infobox")
        .when(num_references > 20, "documented")
        .otherwise("general")
        .alias("label")
    )
