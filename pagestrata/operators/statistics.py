"""Descriptive statistics and scaling for features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions.labels import profile_label
from pagestrata.functions.vectors import standardised
from pagestrata.schemas import FEATURES


def stable_stddev(value: str) -> Column:
    """Return a sample standard deviation aggregate that is exactly 0 for a constant column.

    Merging partial aggregates can introduce floating-point error, which scaling would amplify.
    """
    return F.expr(f"stddev_samp({value}) * if(min({value}) = max({value}), 0, 1)")


def summary(value: str) -> list[Column]:
    """Return the ``n``, ``mean``, ``stddev``, ``min`` and ``max`` aggregates for a column."""
    return [
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        stable_stddev(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def approx_quantiles(value: str, *percentiles: int) -> list[Column]:
    """Return ``p<percentile>`` aggregates computed from one sketch with 0.01% rank error."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], 10_000
    )
    return [
        estimates[index].alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]


def aggregate_per_column(
    df: DataFrame,
    build_aggregates: Callable[[str], list[Column]],
    keys: Sequence[str] = (),
    columns: Sequence[str] = FEATURES,
    variable_col: str = "feature",
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    column_stats = [
        F.struct(F.lit(column).alias(variable_col), *build_aggregates(column))
        for column in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*column_stats).alias("_all"))
        .select(*keys, F.inline("_all"))
    )


def profile_groups(articles: DataFrame, group_col: str) -> DataFrame:
    """Return each group's size ``n``, feature means and ``label``."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return (
        articles.groupBy(group_col)
        .agg(F.count("*").alias("n"), *means)
        .select("*", profile_label())
    )


@dataclass(frozen=True)
class Scaler:
    """Summary statistics for each dimension of ``features``. Undefined statistics are 0."""

    n: int
    mean: np.ndarray
    stddev: np.ndarray
    min: np.ndarray
    max: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int = len(FEATURES)) -> "Scaler":
        """Compute the feature statistics in one pass."""
        values = df.select(F.posexplode("features").alias("position", "value"))
        stats_matrix = np.zeros((5, width))
        for position, *statistics in (
            values.groupBy("position").agg(*summary("value")).collect()
        ):
            stats_matrix[:, position] = [statistic or 0 for statistic in statistics]
        return cls(int(stats_matrix[0, 0]), *stats_matrix[1:])

    def weights(self, scaling: bool = True) -> np.ndarray:
        """Return each feature's scale factor: 1 / stddev, 0 if constant, or 1 if scaling is off."""
        if not scaling:
            return np.ones_like(self.stddev)
        return np.divide(
            1, self.stddev, out=np.zeros_like(self.stddev), where=self.stddev > 0
        )

    def standardised(self) -> Column:
        """Return ``features`` standardised to z-scores."""
        return standardised(self.mean, self.weights(), len(self.mean))

    def describe(self, feature_names: Sequence[str] = FEATURES) -> dict:
        """Return the statistics keyed by feature name, for reporting."""
        fields = ("mean", "stddev", "min", "max")
        return {
            name: {field: float(getattr(self, field)[position]) for field in fields}
            for position, name in enumerate(feature_names)
        }
