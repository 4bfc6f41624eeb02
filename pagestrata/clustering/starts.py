"""Centroid initialisation for K-means.

Random initialisation follows k-means|| (Bahmani et al., "Scalable K-Means++", 2012). Each run
samples its own candidates from all points, a few per centroid and round, favouring points far
from its existing candidates. A final pass weights each candidate by the number of points nearest
to it, and k-means++ selects the centroids from the candidates. All runs share these passes.

Sampling hashes each point's values, so results do not depend on row order or partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.clustering.model import Model, squared_distance_matrix
from pagestrata.clustering.points import Points
from pagestrata.functions.draws import DEFAULT_SEED

INIT_ATTEMPTS = 4
_CANDIDATES_PER_CENTROID = 2
_TRIALS_PER_CENTROID = 3


@dataclass(frozen=True)
class _Candidates:
    """A block of candidate centroids, the row count each represents, and the feature weights."""

    block: np.ndarray
    mass: np.ndarray
    weights: np.ndarray

    def centres(self, k: int, seed: int, attempts: int) -> np.ndarray:
        """Return the best k-means++ attempt's centroids; fewer than k if candidates run out."""
        rng = np.random.default_rng([seed, k])
        results = (self._scattered(k, rng) for _ in range(attempts))
        return min(
            results,
            key=lambda centres: self._error(self._distances(centres).min(axis=0)),
        )

    def _error(self, distances: np.ndarray) -> np.ndarray:
        """Sum weighted squared distances, cast to float32 so scaler rounding cannot break ties."""
        return (distances @ self.mass).astype(np.float32)

    def _distances(self, centres: np.ndarray) -> np.ndarray:
        return squared_distance_matrix(self.block, centres, self.weights)

    def _scattered(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Run greedy k-means++: at each step, sample by distance and keep the lowest-cost trial."""
        centres = []
        min_distances = np.inf
        sample_weights = self.mass
        while len(centres) < k and sample_weights.sum() > 0:
            trials = rng.choice(
                self.block.T,
                _TRIALS_PER_CENTROID,
                p=sample_weights / sample_weights.sum(),
            )
            trial_distances = np.minimum(min_distances, self._distances(trials))
            best = np.argmin(self._error(trial_distances))
            centres.append(trials[best])
            min_distances = trial_distances[best]
            sample_weights = trial_distances[best] * self.mass
        return np.array(centres)


def _sample_candidates(
    points: Points,
    weights: np.ndarray,
    sample_specs: Sequence[tuple[int, int, np.ndarray | None]],
) -> list[np.ndarray]:
    """Sample candidates per (k, seed, centres), weighted by squared distance or else uniformly."""

    def compute_sampling_keys(
        block: np.ndarray, hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        for k, seed, centres in sample_specs:
            entropy = [k, seed, 0 if centres is None else len(centres)]
            salt = np.random.SeedSequence(entropy).generate_state(1, np.uint64)
            variates = -np.log(((hash_array(hashes ^ salt) >> 12) + 0.5) / (1 << 52))
            rates = (
                1.0
                if centres is None
                else squared_distance_matrix(block, centres, weights).min(axis=0)
            )
            yield np.divide(
                variates, rates, out=np.full_like(variates, np.inf), where=rates > 0
            )

    return points.lowest(
        compute_sampling_keys,
        [_CANDIDATES_PER_CENTROID * k for k, _, _ in sample_specs],
    )


def _weight_candidates(points: Points, models: Sequence[Model]) -> list[_Candidates]:
    """Replace each candidate with the mean of its assigned points, weighted by their count."""

    def count_and_sum(block: np.ndarray, model: Model) -> np.ndarray:
        membership = (
            model.nearest(block) == np.arange(len(model.centres))[:, None]
        ).astype(float)
        return np.column_stack([membership.sum(axis=1), membership @ block.T])

    offsets = np.cumsum([len(model.centres) for model in models])
    totals = points.total(
        lambda block: np.vstack([count_and_sum(block, model) for model in models]),
        offsets[-1],
        1 + len(points.scaler.mean),
    )
    non_empty = (stats[stats[:, 0] > 0].T for stats in np.split(totals, offsets[:-1]))
    return [
        _Candidates(stats[1:] / stats[0], stats[0], models[0].weights)
        for stats in non_empty
    ]


def init_random_centroids(
    points: Points,
    weights: np.ndarray,
    ks: Sequence[int],
    seeds: Sequence[int] = (DEFAULT_SEED,),
    attempts: int = INIT_ATTEMPTS,
) -> list[Model]:
    """Return an initial model per k and seed, with k capped at the number of distinct points."""
    runs = [(k, seed) for k in ks for seed in seeds]
    if not points.scaler.n:
        return [Model.of([], weights)] * len(runs)
    mean = points.scaler.mean[None]
    first_round = _sample_candidates(
        points, weights, [(*run, centres) for run in runs for centres in (None, mean)]
    )
    first_round = [np.vstack(pair) for pair in zip(first_round[::2], first_round[1::2])]
    second_round = _sample_candidates(
        points, weights, [(*run, centres) for run, centres in zip(runs, first_round)]
    )
    candidate_models = [
        Model.of(np.vstack(pair), weights) for pair in zip(first_round, second_round)
    ]
    return [
        Model.of(candidates.centres(k, seed, attempts), weights)
        for (k, seed), candidates in zip(
            runs, _weight_candidates(points, candidate_models)
        )
    ]


def add_farthest_centroids(
    df: DataFrame, model: Model, k: int, tie_break_col: str
) -> Model:
    """Add centroids by farthest-first traversal until there are k or no distinct points remain."""
    while len(model.centres) < k:
        ranked_df = model.assign(df).orderBy(F.desc("distance"), tie_break_col)
        farthest = ranked_df.select("features", "distance").first()
        if farthest is None or farthest.distance == 0:
            break
        model = Model.of([*model.centres, farthest.features], model.weights)
    return model
