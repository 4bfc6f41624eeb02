"""Cleaning of feature documents before clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.schemas import FEATURES

# Pages with at most this many characters are treated as error pages or stubs.
MIN_PAGE_CHARS = 100


def is_article() -> Column:
    """Return a minimum-length predicate. It uses the raw column so it applies at scan time."""
    page_length = F.col("page_length_chars").try_cast("double")
    return (page_length > MIN_PAGE_CHARS) & ~F.isnan(page_length)


def with_features(documents: DataFrame) -> DataFrame:
    """Cast the six features to double (0 if null, NaN or invalid) and add the feature vector."""
    feature_cols = {
        name: F.expr(f"nanvl(coalesce(try_cast({name} AS double), 0), 0)")
        for name in FEATURES
    }
    return documents.withColumns(feature_cols).withColumn(
        "features", F.array(*FEATURES)
    )


def clean(documents: DataFrame) -> DataFrame:
    """Drop nearly empty documents and add the feature vector to the rest."""
    return with_features(documents.filter(is_article()))
