"""Exact squared-Euclidean silhouette scores without pairwise distance computation.

A point's mean squared distance to the members of a cluster equals its squared distance to their
mean plus their variance, so only per-cluster summary statistics are needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.clustering.model import Fit, squared_distance_matrix
from pagestrata.clustering.points import Points, vectors_to_block
from pagestrata.workspace import checkpoint

# Maximum number of clusters sent to the tasks at once; more are split across multiple passes.
CLUSTERS_PER_PASS = 1_000


@dataclass(frozen=True)
class _Shapes:
    """IDs, sizes, means and per-feature variances for a batch of non-empty clusters."""

    clusters: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, fit: Fit) -> "_Shapes":
        non_empty = np.flatnonzero(fit.sizes)
        return cls(
            non_empty,
            fit.sizes[non_empty],
            fit.means[non_empty],
            fit.variances[non_empty],
        )

    def compare(self, block: np.ndarray, own: np.ndarray, weights: np.ndarray) -> dict:
        """Return each point's mean intra-cluster and nearest-other-cluster squared distances."""
        distances = squared_distance_matrix(block, self.means, weights)
        distances += (self.variances @ weights**2)[:, None]
        is_member = self.clusters[:, None] == own
        peer_counts = (self.sizes - 1.0) @ is_member
        intra_dist = (
            (distances * is_member).sum(axis=0)
            * (peer_counts + 1)
            / np.maximum(peer_counts, 1)
        )
        distances[is_member] = np.inf
        return {
            "peers": peer_counts,
            "inside": intra_dist,
            "outside": distances.min(axis=0),
            "neighbour": self.clusters[distances.argmin(axis=0)],
        }


def _sum_silhouettes(block: np.ndarray, fit: Fit, weights: np.ndarray) -> float:
    comparison = _Shapes.of(fit).compare(block, fit.model.nearest(block), weights)
    mask = (comparison["peers"] > 0) & (comparison["inside"] != comparison["outside"])
    intra_dist = comparison["inside"][mask]
    inter_dist = comparison["outside"][mask]
    return np.sum((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))


def compute_mean_silhouettes(
    points: Points, fits: Sequence[Fit], weights: np.ndarray | None = None
) -> list[float | None]:
    """Score all fits in one pass, using each model's own weights unless ``weights`` is given.

    The score is None for a fit with fewer than two non-empty clusters.
    """
    valid_fits = {
        index: (fit, fit.model.weights if weights is None else weights)
        for index, fit in enumerate(fits)
        if np.count_nonzero(fit.sizes) > 1
    }
    sums = points.total(
        lambda block: np.array(
            [_sum_silhouettes(block, *pair) for pair in valid_fits.values()]
        ),
        len(valid_fits),
    )
    means = {
        index: float(total / points.scaler.n) for index, total in zip(valid_fits, sums)
    }
    return [means.get(index) for index in range(len(fits))]


def find_best_index(silhouettes: Sequence[float | None]) -> int:
    """Return the index of the highest score, taking the first on ties; None ranks last."""
    return int(
        np.argmax([-np.inf if score is None else score for score in silhouettes])
    )


def compute_cluster_stats(rows: DataFrame) -> DataFrame:
    """Compute the size ``n`` and the ``mean`` and ``variance`` vectors for each ``cluster``."""
    exploded_df = rows.select(
        "cluster", F.posexplode("features").alias("position", "value")
    )
    moments_df = exploded_df.groupBy("cluster", "position").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    vector = F.sort_array(F.collect_list(F.struct("position", "mean", "variance")))
    stats_df = moments_df.groupBy("cluster").agg(
        F.max("n").alias("n"), vector.alias("vector")
    )
    return stats_df.select("cluster", "n", "vector.mean", "vector.variance")


def _batch_cluster_stats(stats_df: DataFrame) -> Iterator[_Shapes]:
    row_iter = stats_df.toLocalIterator()
    while batch := sorted(islice(row_iter, CLUSTERS_PER_PASS)):
        yield _Shapes(*map(np.array, zip(*batch)))


def _compare_to_clusters(cluster_stats: _Shapes, weights: np.ndarray) -> Column:
    @F.arrow_udf("peers double, inside double, outside double, neighbour bigint")
    def compare(features: pa.Array, clusters: pa.Array) -> pa.Array:
        comparison = cluster_stats.compare(
            vectors_to_block(features), clusters.to_numpy(), weights
        )
        return pa.record_batch(comparison).to_struct_array()

    return compare("features", "cluster")


def with_silhouettes(
    rows: DataFrame, stats_df: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Add ``silhouette`` and ``neighbour_cluster``; both are null if there is only one cluster."""
    peer_count = F.col("_peers")
    intra_dist = F.col("_inside")
    nearest = F.col("_nearest")
    null_struct = F.lit(None).cast("struct<outside: double, neighbour: bigint>")
    rows = rows.withColumns(
        {"_peers": F.lit(0.0), "_inside": F.lit(0.0), "_nearest": null_struct}
    )
    for batch_index, cluster_stats in enumerate(_batch_cluster_stats(stats_df)):
        rows = checkpoint(rows) if batch_index else rows
        rows = rows.withColumn(
            "_found", _compare_to_clusters(cluster_stats, weights)
        ).withColumns(
            {
                "_peers": peer_count + F.col("_found.peers"),
                "_inside": intra_dist + F.col("_found.inside"),
                "_nearest": F.least(
                    nearest, F.struct("_found.outside", "_found.neighbour")
                ),
            }
        )
    inter_dist = nearest["outside"]
    score = F.when(
        peer_count > 0,
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
    )
    has_neighbour = inter_dist < float("inf")
    new_columns = {
        "silhouette": F.when(has_neighbour, F.zeroifnull(score)),
        "neighbour_cluster": F.when(has_neighbour, nearest["neighbour"].cast("int")),
    }
    return rows.withColumns(new_columns).drop("_peers", "_inside", "_nearest", "_found")
