"""Jobs that apply saved centres to the stored articles and describe the resulting clusters.

Distances are squared Euclidean, with each feature scaled by its standard deviation across articles.
A model that was fitted and saved to ``out_dir`` uses the scaling from its training run.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestrata.clustering import silhouette
from pagestrata.clustering.agreement import adjusted_rand, compute_contingency_tables
from pagestrata.clustering.lloyd import evaluate_models
from pagestrata.clustering.points import cached_points
from pagestrata.functions.rates import percent
from pagestrata.functions.vectors import distance_terms
from pagestrata.operators.cleaning import is_article, with_features
from pagestrata.operators.keyed import top_per_key
from pagestrata.operators.statistics import (
    aggregate_per_column,
    profile_groups,
    summary,
)
from pagestrata.operators.upserts import last_documents
from pagestrata.schemas import FEATURES
from pagestrata.sources import cluster_files
from pagestrata.sources.models import (
    CURRENT_MODEL,
    read_model_with_scaling,
    read_models,
)
from pagestrata.sources.prepared import read_stored_articles
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import read_store
from pagestrata.sources.tables import read_table
from pagestrata.workspace import (
    checkpoint_with_metrics,
    output_folder,
    create_local_dataframe,
)

EXAMPLES_PER_CLUSTER = 3
OUTLIERS_PER_CLUSTER = 10

_EVALUATION_COLUMNS = {
    "model_name": "string",
    "k": "int",
    "cluster_sizes": "array<bigint>",
    "wssse": "double",
    "silhouette": "double",
    "is_best": "boolean",
}
_AGREEMENT_COLUMNS = {
    "model_a": "string",
    "model_b": "string",
    "n": "bigint",
    "clusters_a": "int",
    "clusters_b": "int",
    "adjusted_rand": "double",
}


def _assign_stored_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None, model_name: str
) -> DataFrame:
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
    return model.assign(read_stored_articles(spark, data_dir, out_dir))


def assign_saved_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Return each article's two nearest centres and distances, to show the assignment margin."""
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
    candidates = F.arrays_zip(
        model.distances().alias("distance"), model.numbers().alias("cluster")
    )
    ranked_df = read_stored_articles(spark, data_dir, out_dir).withColumn(
        "choices", F.sort_array(candidates)
    )
    nearest = F.get("choices", 0)
    second_nearest = F.get("choices", 1)
    return ranked_df.select(
        "url_hash",
        nearest["cluster"].alias("cluster"),
        nearest["distance"].alias("distance"),
        second_nearest["cluster"].alias("second_cluster"),
        second_nearest["distance"].alias("second_distance"),
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the silhouette score and WSSSE of every saved model, and flag the best one.

    The best model has the highest silhouette score, rounded to six decimals. Ties are broken by
    smallest k, then by model name.
    """
    with cached_points(read_stored_articles(spark, data_dir, out_dir)) as points:
        models = read_models(spark, data_dir, out_dir, points.scaler.weights())
        model_names = sorted(models, key=lambda name: (len(models[name].centres), name))
        fits = evaluate_models(points, [models[name] for name in model_names])
        scores = silhouette.compute_mean_silhouettes(points, fits)
    # Round so that models with identical clusterings tie despite floating-point error.
    rounded_scores = [score and round(score, 6) for score in scores]
    records = [
        {
            "model_name": name,
            "k": len(fit.sizes),
            "cluster_sizes": fit.sizes.tolist(),
            "wssse": fit.wssse,
            "silhouette": score,
            "is_best": name == model_names[silhouette.find_best_index(rounded_scores)],
        }
        for name, fit, score in zip(model_names, fits, scores)
    ]
    return create_local_dataframe(spark, records, _EVALUATION_COLUMNS)


def saved_model_agreement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_names: Sequence[str] = (),
) -> DataFrame:
    """Compute pairwise agreement between saved models, as a check before replacing one.

    The adjusted Rand index is 1 for identical clusterings, regardless of cluster IDs, and about 0
    for independent ones. All saved models are compared if ``model_names`` is empty.
    """
    with cached_points(read_stored_articles(spark, data_dir, out_dir)) as points:
        models = read_models(
            spark, data_dir, out_dir, points.scaler.weights(), *model_names
        )
        contingency_tables = compute_contingency_tables(points, models)
    rows = (
        (
            *pair,
            points.scaler.n,
            *(table.any(axis).sum() for axis in (1, 0)),
            adjusted_rand(table),
        )
        for pair, table in contingency_tables.items()
    )
    return create_local_dataframe(
        spark, (dict(zip(_AGREEMENT_COLUMNS, row)) for row in rows), _AGREEMENT_COLUMNS
    )


def article_silhouettes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Compute each article's silhouette score, to identify poorly clustered articles.

    ``neighbour_cluster`` is the other cluster with the smallest mean distance to the article. A
    negative score means that its members are closer on average than those of the assigned cluster.
    """
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
    assigned_df = model.assign(read_stored_articles(spark, data_dir, out_dir))
    cluster_stats = silhouette.compute_cluster_stats(assigned_df)
    scored_df = silhouette.with_silhouettes(assigned_df, cluster_stats, model.weights)
    return scored_df.select("url_hash", "cluster", "silhouette", "neighbour_cluster")


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Return each cluster's size, feature means and label, and write the means as CSV."""
    profiles_df = profile_groups(
        _assign_stored_articles(spark, data_dir, out_dir, model_name), "cluster"
    )
    profiles_df, metrics = checkpoint_with_metrics(
        profiles_df, articles=F.zeroifnull(F.sum("n"))
    )
    cluster_files.write_profiles(
        profiles_df, f"{output_folder(spark, out_dir)}/model_profiles"
    )
    share_pct = percent("n", F.lit(metrics["articles"])).alias("share_pct")
    return profiles_df.select("cluster", "n", share_pct, *FEATURES, "label")


def cluster_examples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the three articles nearest to each cluster's centre."""
    assigned_df = _assign_stored_articles(spark, data_dir, out_dir, model_name)
    examples_df = top_per_key(
        assigned_df,
        "cluster",
        ["distance", "url_hash"],
        EXAMPLES_PER_CLUSTER,
        "example_no",
    )
    output_columns = (
        "url_hash",
        "title",
        "url",
        "page_length_chars",
        "num_sections",
        "distance",
    )
    return examples_df.select("cluster", "example_no", *output_columns)


def cluster_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Return the ten articles that contribute most to each cluster's squared error.

    ``main_feature`` is the feature that contributes most to the article's distance from its centre.
    """
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
    assigned_df = model.assign(read_stored_articles(spark, data_dir, out_dir))
    cluster_sse_df = assigned_df.groupBy("cluster").agg(
        F.sum("distance").alias("error")
    )
    order_by = [F.desc("distance"), "url_hash"]
    outliers_df = top_per_key(
        assigned_df, "cluster", order_by, OUTLIERS_PER_CLUSTER, "outlier_no"
    )

    terms_per_centre = (
        distance_terms(centre, model.weights, len(FEATURES)) for centre in model.centres
    )
    terms = F.map_from_arrays(model.numbers(), F.array(*terms_per_centre))[
        F.col("cluster")
    ]
    max_term_position = F.array_position("terms", F.array_max("terms")).cast("int")
    return (
        outliers_df.withColumn("terms", terms)
        .join(cluster_sse_df, "cluster")
        .select(
            "cluster",
            "outlier_no",
            "url_hash",
            "title",
            "distance",
            percent("distance", "error").alias("error_share_pct"),
            F.element_at(F.lit(list(FEATURES)), max_term_position).alias(
                "main_feature"
            ),
        )
    )


def cluster_feature_contrast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Summarise each feature per cluster, with the ratio of its mean to the largest cluster's."""
    stats_df = aggregate_per_column(
        _assign_stored_articles(spark, data_dir, out_dir, model_name),
        summary,
        ["cluster"],
    )
    baseline_mean = F.first("mean").over(
        Window.partitionBy("feature").orderBy(F.desc("n"), "cluster")
    )
    return stats_df.withColumn("times_base", F.try_divide("mean", baseline_mean))


def scaling_assignment_shift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Count the articles that change cluster when the same centres are used without scaling.

    Returns one row per (scaled, raw) cluster pair; ``share_pct`` is relative to the scaled cluster.
    """
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
    unscaled_model = replace(model, weights=np.ones_like(model.weights))
    assigned_df = model.assign(
        read_stored_articles(spark, data_dir, out_dir), "scaled_cluster"
    )
    grouped = unscaled_model.assign(assigned_df, "raw_cluster").groupBy(
        "scaled_cluster", "raw_cluster"
    )
    counts_df = grouped.agg(
        F.count("*").alias("n"), F.avg("page_length_chars").alias("mean_length")
    )
    share_pct = percent(
        "n", F.sum("n").over(Window.partitionBy("scaled_cluster"))
    ).alias("share_pct")
    return counts_df.select(
        "scaled_cluster", "raw_cluster", "n", share_pct, "mean_length"
    )


def cluster_moves_after_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Count the keys per cluster transition that upserting the pending documents would produce.

    Cluster -1 marks a document too short to be clustered, and -2 a key not yet in the store.
    """
    model = read_model_with_scaling(spark, data_dir, out_dir, model_name)

    def assign_clusters(documents_df: DataFrame, output_column: str) -> DataFrame:
        cluster = (
            F.when(is_article(), F.col("cluster")).otherwise(-1).alias(output_column)
        )
        return model.assign(with_features(documents_df)).select("url_hash", cluster)

    pending_df = read_table(spark, data_dir, "scraped_features")
    after_df = assign_clusters(
        last_documents(pending_df.select("url_hash", "doc_seq", *FEATURES)),
        "to_cluster",
    )
    before_df = assign_clusters(
        read_store(spark, data_dir, out_dir, "feature_store"), "from_cluster"
    )
    transitions_df = after_df.join(before_df, "url_hash", "left").fillna(
        {"from_cluster": -2}
    )
    return transitions_df.groupBy("from_cluster", "to_cluster").agg(
        F.count("*").alias("n")
    )


def export_cluster_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Export every article with its cluster and features as CSV, and read it back."""
    out_dir = output_folder(spark, out_dir)
    path = f"{out_dir}/model_results"
    rows_written = cluster_files.write_results(
        _assign_stored_articles(spark, data_dir, out_dir, model_name), path
    )
    write_report(spark, out_dir, "result_export", {"rows_written": rows_written})
    return cluster_files.read_results(spark, path)
