"""Lloyd's algorithm for multiple models at once, with one pass over the points per iteration."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from pagestrata.clustering.model import Fit, Model
from pagestrata.clustering.points import Points
from pagestrata.clustering.starts import init_random_centroids

MAX_ITERATIONS = 20
# A model has converged once no centroid moves farther than this in its weighted feature space.
TOLERANCE = 1e-4


def _compute_cluster_sums(block: np.ndarray, model: Model) -> np.ndarray:
    """Return one row per centroid: point count, feature sums and sums of squared deviations."""
    membership = (
        model.nearest(block) == np.arange(len(model.centres))[:, None]
    ).astype(float)
    squared_errors = (block - model.centres.T @ membership) ** 2
    return np.column_stack(
        [membership.sum(axis=1), membership @ block.T, membership @ squared_errors.T]
    )


def evaluate_models(points: Points, models: Sequence[Model]) -> list[Fit]:
    """Assign all points to clusters under each model and compute per-cluster statistics."""
    width = len(points.scaler.mean)
    offsets = np.cumsum([0, *(len(model.centres) for model in models)])
    totals = points.total(
        lambda block: np.vstack(
            [_compute_cluster_sums(block, model) for model in models]
        ),
        offsets[-1],
        1 + 2 * width,
    )
    return [
        Fit(model, stats[:, 0].astype(np.int64), *np.hsplit(stats[:, 1:], 2))
        for model, stats in zip(models, np.split(totals, offsets[1:-1]))
    ]


def _has_converged(fit: Fit, tolerance: float) -> bool:
    squared_shifts = (fit.means - fit.model.centres) ** 2 @ fit.model.weights**2
    return bool(np.all(squared_shifts <= tolerance**2))


def run_lloyd(
    points: Points,
    models: Sequence[Model],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Fit]:
    """Iteratively update centroids to their cluster means and return the final cluster statistics.

    Converged models are skipped in later passes.
    """
    fits = evaluate_models(points, models)
    unconverged = range(len(fits))
    for _ in range(max_iterations):
        active = [
            i
            for i in unconverged
            if not np.array_equal(fits[i].means, fits[i].model.centres)
        ]
        if not active:
            break
        unconverged = [i for i in active if not _has_converged(fits[i], tolerance)]
        updated_models = [replace(fits[i].model, centres=fits[i].means) for i in active]
        for i, fit in zip(active, evaluate_models(points, updated_models)):
            fits[i] = fit
    return fits


def fit_kmeans(
    points: Points, ks: Sequence[int], weights: np.ndarray, tolerance: float = TOLERANCE
) -> list[Fit]:
    """Fit one model per k with seeded random initialisation; number clusters by descending size."""
    fits = run_lloyd(points, init_random_centroids(points, weights, ks), tolerance)
    return [fit.largest_first() for fit in fits]
