"""Single-machine NumPy reference implementations of k-means and its evaluation metrics."""

from collections.abc import Sequence

import numpy as np

from pagestrata.schemas import FEATURES


def articles(documents: list[dict]) -> list[dict]:
    return [row for row in documents if (row["page_length_chars"] or 0) > 100]


def stored_articles(tables) -> list[dict]:
    return sorted(
        articles(tables.rows("feature_store")), key=lambda row: row["url_hash"]
    )


def feature_matrix(rows: Sequence[dict]) -> np.ndarray:
    return np.array(
        [[row[name] or 0 for name in FEATURES] for row in rows], float
    ).reshape(-1, 6)


def label(means: dict) -> str:
    length = means["page_length_chars"]
    references = means["num_references"]
    rules = {
        "extensive": length > 10_000 and references > 30,
        "short": length < 3_000 and references < 10,
        "infobox": means["num_infobox_rows"] > 10,
        "documented": references > 20,
    }
    return next((name for name, matches in rules.items() if matches), "general")


def profile(rows: Sequence[dict]) -> dict:
    means = dict(zip(FEATURES, feature_matrix(rows).mean(axis=0)))
    return {"n": len(rows), **means, "label": label(means)}


def standardise(points: np.ndarray, fit_data: np.ndarray | None = None) -> np.ndarray:
    fit_data = points if fit_data is None else fit_data
    points = np.reshape(points, (-1, fit_data.shape[1]))
    if len(fit_data) < 2:
        return np.zeros_like(points)
    has_variance = np.ptp(fit_data, axis=0) > 0
    return (
        (points - fit_data.mean(axis=0))
        * has_variance
        / np.where(has_variance, fit_data.std(axis=0, ddof=1), 1)
    )


def distances(points: np.ndarray, centres: Sequence) -> np.ndarray:
    return np.column_stack([((points - centre) ** 2).sum(axis=1) for centre in centres])


def nearest(points: np.ndarray, centres: Sequence) -> tuple[np.ndarray, np.ndarray]:
    if not len(points):
        return np.zeros(0, int), np.zeros(0)
    sq_distances = distances(points, centres)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd(
    points: np.ndarray, centres: np.ndarray, transform=lambda values: values
) -> np.ndarray:
    centres = np.array(centres)
    for _ in range(20):
        clusters, _ = nearest(transform(points), transform(centres))
        for cluster in set(clusters):
            centres[cluster] = points[clusters == cluster].mean(axis=0)
    return centres


def best_restart_wssse(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(7)
    costs = [np.inf] if len(points) else [0.0]
    for _ in range(10 if len(points) else 0):
        centres = [rng.choice(points)]
        while (
            len(centres) < k and (sq_distances := nearest(points, centres)[1]).sum() > 0
        ):
            centres.append(rng.choice(points, p=sq_distances / sq_distances.sum()))
        costs.append(nearest(points, lloyd(points, centres))[1].sum())
    return min(costs)


def silhouettes(points: np.ndarray, clusters: Sequence[int]) -> np.ndarray | None:
    _, clusters, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    if len(sizes) < 2:
        return None
    scores = []
    for point, cluster in zip(points, clusters):
        sums = np.bincount(clusters, ((points - point) ** 2).sum(axis=1))
        a = sums[cluster] / max(sizes[cluster] - 1, 1)
        b = np.delete(sums / sizes, cluster).min()
        scores.append(0 if sizes[cluster] == 1 or a == b else (b - a) / max(a, b))
    return np.array(scores)


def mean_silhouette(points: np.ndarray, clusters: Sequence[int]) -> float | None:
    scores = silhouettes(points, clusters)
    return None if scores is None else scores.mean()


def assert_good_clusters(
    points: np.ndarray,
    clusters: Sequence[int],
    k: int,
    at_home: float,
    excess: float | None = None,
) -> None:
    """Assert that the clustering has converged and, optionally, that its WSSSE is low enough.

    ``at_home`` is the minimum fraction of points assigned to their nearest centroid.
    ``excess`` is the maximum ratio of the WSSSE to that of the best reference restart.
    """
    clusters = np.array(clusters, int)
    n_distinct = len(np.unique(points, axis=0))
    assert len(clusters) == len(points)
    assert set(clusters) == set(range(min(k, n_distinct)))
    assert len(np.unique(np.column_stack([points, clusters]), axis=0)) == n_distinct
    if n_distinct > 1:
        means = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
        )
        assert np.mean(nearest(points, means)[0] == clusters) >= at_home
        if excess:
            wssse = ((points - means[clusters]) ** 2).sum()
            assert wssse <= excess * best_restart_wssse(points, k) + 1e-9
