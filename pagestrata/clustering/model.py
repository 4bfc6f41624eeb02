"""K-means model, per-cluster fit statistics and cluster assignment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions import vectors


def squared_distance_matrix(
    block: np.ndarray, centres: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return weighted squared distances, with one row per centroid and one column per point."""
    squared_weights = np.square(weights)
    return np.array(
        [squared_weights @ (block - centre[:, None]) ** 2 for centre in centres]
    )


@dataclass(frozen=True)
class Model:
    """Centroids, their cluster IDs in ascending order, and the feature weights for distances."""

    centres: np.ndarray
    clusters: Sequence[int]
    weights: np.ndarray

    @classmethod
    def of(cls, centres: Sequence, weights: np.ndarray) -> "Model":
        """Create a model with sequential cluster IDs starting at 0."""
        return cls(
            np.reshape(centres, (-1, len(weights))), range(len(centres)), weights
        )

    def nearest(self, block: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid index, breaking ties by lowest index."""
        return squared_distance_matrix(block, self.centres, self.weights).argmin(axis=0)

    def distances(self) -> Column:
        """Return an array column of the row's squared distance to each centroid."""
        return vectors.squared_distances(self.centres, self.weights, len(self.weights))

    def numbers(self) -> Column:
        """Return the cluster IDs as a literal array column."""
        return F.lit(list(self.clusters)).cast("array<int>")

    def assign(self, df: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add the nearest cluster (lowest ID on ties) and squared ``distance``; no shuffle."""
        cluster = F.get(self.numbers(), vectors.array_argmin("_distances"))
        # Keep the cluster non-nullable, or a join on it recomputes all distances to filter nulls.
        new_columns = {
            output_col: F.zeroifnull(cluster),
            "distance": F.array_min("_distances"),
        }
        distances_df = df.withColumn("_distances", self.distances())
        return distances_df.withColumns(new_columns).drop("_distances")


@dataclass(frozen=True)
class Fit:
    """A model with per-cluster counts, feature sums and summed squared deviations from centroid."""

    model: Model
    sizes: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, falling back to the centroid for an empty cluster."""
        sizes = self.sizes[:, None]
        return np.divide(
            self.sums, sizes, out=self.model.centres.copy(), where=sizes > 0
        )

    @property
    def errors(self) -> np.ndarray:
        """The sum of squared distances to the centroid, per cluster."""
        return self.squares @ self.model.weights**2

    @property
    def wssse(self) -> float:
        """The within-set sum of squared errors across all clusters."""
        return float(np.sort(self.errors).sum())

    @property
    def variances(self) -> np.ndarray:
        """The population variance of each feature within each cluster."""
        mean_squared_errors = self.squares / np.maximum(self.sizes, 1)[:, None]
        return np.maximum(
            mean_squared_errors - (self.means - self.model.centres) ** 2, 0
        )

    def largest_first(self) -> "Fit":
        """Relabel clusters by descending size, so equivalent solutions get the same cluster IDs."""
        order = np.lexsort([*self.model.centres.T[::-1], -self.sizes])
        model = replace(self.model, centres=self.model.centres[order])
        return Fit(model, self.sizes[order], self.sums[order], self.squares[order])
