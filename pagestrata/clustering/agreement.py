"""Agreement metrics between different clusterings of the same points."""

import math
from collections.abc import Mapping
from itertools import combinations

import numpy as np

from pagestrata.clustering.model import Model
from pagestrata.clustering.points import Points


def compute_contingency_tables(
    points: Points, models: Mapping[str, Model]
) -> dict[tuple, np.ndarray]:
    """Compute the cluster contingency table for every pair of models in a single pass."""
    model_pairs = combinations(sorted(models), 2)
    shapes = {
        (a, b): (len(models[a].centres), len(models[b].centres)) for a, b in model_pairs
    }

    def count_label_pairs(block: np.ndarray) -> np.ndarray:
        labels = {name: model.nearest(block) for name, model in models.items()}
        return np.concatenate(
            [
                np.bincount(labels[a] * n_cols + labels[b], minlength=n_rows * n_cols)
                for (a, b), (n_rows, n_cols) in shapes.items()
            ]
        )

    offsets = np.cumsum([0, *map(math.prod, shapes.values())])
    counts = np.split(
        points.total(count_label_pairs, offsets[-1]).astype(np.int64), offsets[1:-1]
    )
    return {
        pair: table.reshape(shape)
        for (pair, shape), table in zip(shapes.items(), counts)
    }


def adjusted_rand(table: np.ndarray) -> float | None:
    """Compute the adjusted Rand index from exact integer pair counts; None if under two points."""

    def count_pairs(counts: np.ndarray) -> int:
        return sum(math.comb(count, 2) for count in counts.ravel().tolist())

    total, in_both, in_a, in_b = map(
        count_pairs, (table.sum(), table, table.sum(1), table.sum(0))
    )
    if not total:
        return None
    denominator = total * (in_a + in_b) - 2 * in_a * in_b
    return 2 * (total * in_both - in_a * in_b) / denominator if denominator else 1.0
