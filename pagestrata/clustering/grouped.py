"""Fit a scaler and a K-means model per group, for any number of groups of any size.

Models are stored as DataFrame rows. Each pass joins them to the points and aggregates, so even a
heavily skewed group is processed by all tasks. When there are few groups, the models are
sent in the task closure instead, so an iteration needs neither a join nor a shuffle.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.clustering.lloyd import MAX_ITERATIONS, TOLERANCE
from pagestrata.clustering.points import cached_points
from pagestrata.functions.draws import uniform_by_key
from pagestrata.functions.vectors import array_argmin, mean_vector, squared_distances
from pagestrata.operators.keyed import salted_join
from pagestrata.operators.statistics import stable_stddev
from pagestrata.workspace import (
    cached,
    scratch_folder,
    write_scratch_table,
    create_local_dataframe,
    write_scratch_table_with_metrics,
)

# Maximum number of models to broadcast; above this, use a salted shuffle join.
BROADCAST_MODELS = 100_000
FEW_GROUPS = 1_000

_MODEL = {
    "group": "string",
    "weights": "array<double>",
    "centres": "array<array<double>>",
}


def _sample_weighted_vector(rate: Column, number: int) -> Column:
    """Return an aggregate that samples one vector weighted by ``rate``; null if all rates are 0."""
    sampling_key = F.try_divide(
        -F.log1p(-uniform_by_key("row_hash", f"centre {number}")), rate
    )
    return F.min_by("features", sampling_key)


def _init_first_centroid(points_df: DataFrame, width: int) -> DataFrame:
    feature_exprs = [f"features[{i}]" for i in range(width)]
    weights = (
        F.zeroifnull(F.try_divide(F.lit(1), stable_stddev(expr)))
        for expr in feature_exprs
    )
    return points_df.groupBy("group").agg(
        F.array(*weights).alias("weights"),
        F.array(_sample_weighted_vector(F.lit(1), 0)).alias("centres"),
    )


def _add_next_centroid(
    models_df: DataFrame, assigned_df: DataFrame, number: int
) -> DataFrame:
    """Run one k-means++ step on all rows; groups whose vectors are all centroids are unchanged."""
    sampled_df = assigned_df.groupBy("group").agg(
        _sample_weighted_vector(F.array_min("distances"), number).alias("drawn")
    )
    centres = F.array_compact(F.array_append("centres", F.col("drawn")))
    return models_df.join(sampled_df, "group").select(
        "group", "weights", centres.alias("centres")
    )


def _assign_clusters(joined_df: DataFrame, k: int, width: int) -> DataFrame:
    distances = squared_distances(
        (f"get(centres, {j})" for j in range(k)), "weights", width
    )
    distances_df = joined_df.withColumn("distances", distances)
    return distances_df.withColumn("cluster", array_argmin("distances"))


def _update_centroids(
    assigned_df: DataFrame, width: int, tolerance: float
) -> DataFrame:
    """Update centroids to their cluster means and flag converged models in ``settled``."""
    model_cols = ["group", "weights", "centres"]
    means_df = assigned_df.groupBy(*model_cols, "cluster").agg(
        mean_vector(width).alias("features")
    )
    squared_shift = squared_distances(["centres[cluster]"], "weights", width)[0]
    updates_df = means_df.groupBy(*model_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "features"))).alias(
            "means"
        ),
        F.bool_and(squared_shift <= tolerance**2).alias("settled"),
    )
    centres = F.transform(
        "centres", lambda centre, j: F.coalesce(F.col("means")[j], centre)
    )
    return updates_df.select("group", "weights", centres.alias("centres"), "settled")


def _run_lloyd_with_joins(
    moving: DataFrame, assign_fn: Callable, width: int, tolerance: float, folder: str
) -> DataFrame:
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        updated_df = _update_centroids(assign_fn(moving), width, tolerance)
        updated_df, metrics = write_scratch_table_with_metrics(
            updated_df, folder, moving=F.count_if(~F.col("settled"))
        )
        converged_dfs.append(updated_df.filter("settled").drop("settled"))
        moving = updated_df.filter("NOT settled").drop("settled")
        if not metrics["moving"]:
            break
    return write_scratch_table(reduce(DataFrame.unionByName, converged_dfs, moving))


def _compute_cluster_sums(
    block: np.ndarray, centres: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count and sum the points per group and cluster; the block's last row is the group index."""
    vectors = block[:-1].T
    groups = block[-1].astype(np.intp)
    deviations = (vectors[:, None] - centres[groups]) * weights[groups, None]
    sums = np.zeros((*centres.shape[:2], len(block)))
    labels = np.nanargmin((deviations**2).sum(axis=2), axis=1)
    np.add.at(sums, (groups, labels), np.column_stack([np.ones(len(vectors)), vectors]))
    return sums


def _run_lloyd_on_driver(
    points_df: DataFrame, initial_df: DataFrame, k: int, tolerance: float
) -> DataFrame:
    groups, weights, initial_centres = zip(*initial_df.collect())
    weights = np.array(weights)
    # Pad with NaN for groups that have fewer than k centroids.
    centres = np.full((len(groups), k, weights.shape[1]), np.nan)
    for padded, initial in zip(centres, initial_centres):
        padded[: len(initial)] = initial
    group_lookup = (
        {"group": group, "number": float(index)} for index, group in enumerate(groups)
    )
    group_lookup = create_local_dataframe(
        points_df.sparkSession, group_lookup, {"group": "string", "number": "double"}
    )
    indexed_df = points_df.join(F.broadcast(group_lookup), "group")
    indexed_df = indexed_df.select(
        F.array_append("features", F.col("number")).alias("features")
    )
    active = np.ones((len(groups), 1, 1), bool)
    with cached_points(indexed_df, weights.shape[1] + 1) as points:
        for _ in range(MAX_ITERATIONS):
            sum_block = partial(_compute_cluster_sums, centres=centres, weights=weights)
            totals = points.total(sum_block, len(groups), k, weights.shape[1] + 1)
            sizes, sums = totals[..., :1], totals[..., 1:]
            means = np.divide(
                sums, sizes, out=centres.copy(), where=active & (sizes > 0)
            )
            squared_shifts = (((means - centres) * weights[:, None]) ** 2).sum(
                axis=2, keepdims=True
            )
            centres, active = means, (squared_shifts > tolerance**2).any(
                axis=1, keepdims=True
            )
            if not active.any():
                break
    fitted = (
        padded[: len(initial)].tolist()
        for padded, initial in zip(centres, initial_centres)
    )
    records = (
        dict(zip(_MODEL, model)) for model in zip(groups, weights.tolist(), fitted)
    )
    return create_local_dataframe(points_df.sparkSession, records, _MODEL)


def cluster_per_group(
    rows: DataFrame,
    key: str,
    group: str,
    k: int,
    width: int,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Standardise and cluster each group independently, returning ``key``, ``group`` and cluster.

    ``group`` is a string column; rows where it is null are dropped. Each group gets k centroids,
    or one per distinct vector if it has fewer than k.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), "features")
    rows = rows.filter(F.isnotnull("group")).withColumn("row_hash", F.xxhash64("key"))
    with cached(rows.drop("key")) as points_df, scratch_folder(
        rows.sparkSession
    ) as folder:
        initial_df, metrics = write_scratch_table_with_metrics(
            _init_first_centroid(points_df, width), folder, n=F.count("*")
        )

        def join_and_assign(df: DataFrame, models_df: DataFrame) -> DataFrame:
            if metrics["n"] <= BROADCAST_MODELS:
                return _assign_clusters(
                    df.join(F.broadcast(models_df), "group"), k, width
                )
            return _assign_clusters(
                salted_join(df, models_df, ["group"], "row_hash", "inner"), k, width
            )

        for centre_index in range(1, k):
            extended_df = _add_next_centroid(
                initial_df, join_and_assign(points_df, initial_df), centre_index
            )
            initial_df = write_scratch_table(extended_df, folder)
        if 0 < metrics["n"] <= FEW_GROUPS:
            models_df = _run_lloyd_on_driver(points_df, initial_df, k, tolerance)
        else:
            models_df = _run_lloyd_with_joins(
                initial_df,
                partial(join_and_assign, points_df),
                width,
                tolerance,
                folder,
            )
    assigned_df = join_and_assign(rows, models_df)
    return assigned_df.select(
        F.col("key").alias(key), F.col("group").alias(group), "cluster"
    )
