"""Fit clustering models over a range of k and select the best by silhouette score."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pagestrata.clustering.lloyd import fit_kmeans
from pagestrata.clustering.model import Fit
from pagestrata.clustering.points import Points
from pagestrata.clustering.silhouette import find_best_index, compute_mean_silhouettes
from pagestrata.workspace import create_local_dataframe

K_RANGE = range(2, 9)

Fitter = Callable[[Points, Sequence[int], np.ndarray], list[Fit]]

FIT_COLUMNS = {
    "centres": "array<array<double>>",
    "cluster_sizes": "array<bigint>",
    "wssse": "double",
}
_SWEEP_COLUMNS = {
    "k": "int",
    **FIT_COLUMNS,
    "silhouette": "double",
    "is_best": "boolean",
}


def describe_fit(fit: Fit, origin: Sequence[float]) -> dict:
    """Return a fit's ``FIT_COLUMNS`` values, with centroids centred on ``origin`` and scaled."""
    return {
        "centres": ((fit.model.centres - origin) * fit.model.weights).tolist(),
        "cluster_sizes": fit.sizes.tolist(),
        "wssse": fit.wssse,
    }


@dataclass(frozen=True)
class Sweep:
    """The fitted model and mean silhouette score for each k, in ascending order of k."""

    ks: Sequence[int]
    fits: Sequence[Fit]
    silhouettes: Sequence[float | None]
    mean: Sequence[float]

    @classmethod
    def run(
        cls,
        points: Points,
        ks: Sequence[int],
        scaling: bool = True,
        fitter: Fitter = fit_kmeans,
    ) -> "Sweep":
        """Fit and score a model for each k."""
        if not ks or min(ks) < 2:
            raise ValueError(f"every k must be at least 2, got {list(ks)}")
        ks = sorted(ks)
        fits = fitter(points, ks, points.scaler.weights(scaling))
        return cls(ks, fits, compute_mean_silhouettes(points, fits), points.scaler.mean)

    def best(self) -> tuple[int, Fit, float | None]:
        """Return ``(k, fit, score)`` for the highest silhouette, breaking ties by smallest k."""
        index = find_best_index(self.silhouettes)
        return self.ks[index], self.fits[index], self.silhouettes[index]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the sweep results as a DataFrame with one row per k."""
        best_k = self.best()[0]
        records = [
            {
                "k": k,
                **describe_fit(fit, self.mean),
                "silhouette": score,
                "is_best": k == best_k,
            }
            for k, fit, score in zip(self.ks, self.fits, self.silhouettes)
        ]
        return create_local_dataframe(spark, records, _SWEEP_COLUMNS)
