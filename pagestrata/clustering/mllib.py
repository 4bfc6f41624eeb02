"""Fit K-means with the MLlib estimator, for results that must match other MLlib jobs.

MLlib fits one model at a time, and its random initialisation depends on the input partitioning.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from pagestrata.clustering.lloyd import MAX_ITERATIONS, evaluate_models
from pagestrata.clustering.model import Fit, Model
from pagestrata.clustering.points import Points
from pagestrata.functions.draws import DEFAULT_SEED
from pagestrata.functions.vectors import standardised
from pagestrata.workspace import cached

MAX_CONCURRENT_FITS = 4


def fit_with_mllib(points: Points, ks: Sequence[int], weights: np.ndarray) -> list[Fit]:
    """Fit one model per k, preserving MLlib's cluster IDs."""
    mean = points.scaler.mean
    vector = array_to_vector(standardised(mean, weights, len(mean)))
    scaled_df = points.rows.select(vector.alias("features"))

    @inheritable_thread_target(points.rows.sparkSession)
    def fit_model(k: int) -> Model:
        if not points.scaler.n:
            return Model.of([], weights)
        mllib_model = KMeans(k=k, seed=DEFAULT_SEED, maxIter=MAX_ITERATIONS).fit(
            scaled_df
        )
        centres = np.array(mllib_model.clusterCenters())
        deviations = np.divide(
            centres, weights, out=np.zeros_like(centres), where=weights > 0
        )
        return Model.of(mean + deviations, weights)

    # Cache the vectors up front so the fits share them instead of each caching its own copy.
    with cached(scaled_df), ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        return evaluate_models(points, list(pool.map(fit_model, ks)))
