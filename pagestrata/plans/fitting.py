"""Jobs that fit K-means models to stored articles or high-dimensional embeddings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.clustering.grouped import cluster_per_group
from pagestrata.clustering.lloyd import fit_kmeans, run_lloyd
from pagestrata.clustering.mllib import fit_with_mllib
from pagestrata.clustering.model import Fit, Model
from pagestrata.clustering.points import cached_points, nearest_centroid_wide
from pagestrata.clustering.silhouette import compute_cluster_stats, with_silhouettes
from pagestrata.clustering.starts import add_farthest_centroids, init_random_centroids
from pagestrata.clustering.sweep import (
    FIT_COLUMNS,
    K_RANGE,
    Fitter,
    Sweep,
    describe_fit,
)
from pagestrata.functions.draws import uniform_by_key
from pagestrata.functions.urls import site
from pagestrata.functions.vectors import is_finite_vector
from pagestrata.operators.cleaning import clean
from pagestrata.operators.statistics import Scaler
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES
from pagestrata.sources.cluster_files import write_evaluation
from pagestrata.sources.models import (
    centre_records,
    read_fitted_models,
    read_models,
    save_model,
)
from pagestrata.sources.prepared import read_stored_articles
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint, output_folder, create_local_dataframe

EMBEDDING_WIDTH = 64
# Training sample fraction, raised if needed so the expected row count reaches MIN_SAMPLE_SIZE.
SAMPLE_FRACTION = 0.1
MIN_SAMPLE_SIZE = 1_000

_RESTART_COLUMNS = {"start_no": "int", **FIT_COLUMNS, "is_best": "boolean"}
_CENTRE_COLUMNS = {
    "cluster": "int",
    "centre_scaled": "array<double>",
    "centre_raw": "array<double>",
    "n": "bigint",
    "wssse": "double",
}
_REFINED_CENTRE_COLUMNS = {
    "model_name": "string",
    "cluster_no": "int",
    **NUMERIC_FEATURES,
    "n": "bigint",
    "wssse": "double",
}


def _fit(df: DataFrame, k: int, width: int = len(FEATURES)) -> tuple[Fit, list]:
    """Fit K-means on standardised features and return the fit and its standardised centroids."""
    with cached_points(df, width) as points:
        [fit] = fit_kmeans(points, [k], points.scaler.weights())
    return fit, describe_fit(fit, points.scaler.mean)["centres"]


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = K_RANGE,
    fitter: Fitter = fit_kmeans,
    export_name: str = "sweep_evaluation",
) -> DataFrame:
    """Fit and evaluate each k, flag the best by silhouette score and write the scores to CSV.

    Returns one row per k with its standardised centroids, largest cluster first. Ties go to the
    smallest k.
    """
    with cached_points(read_stored_articles(spark, data_dir, out_dir)) as points:
        evaluation = Sweep.run(points, ks, fitter=fitter).table(spark)
    write_evaluation(evaluation, f"{output_folder(spark, out_dir)}/{export_name}")
    return evaluation


def kmeans_mllib_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Run the sweep with the MLlib estimator, for comparison with MLlib-trained models."""
    return kmeans_sweep(
        spark, data_dir, out_dir, ks, fit_with_mllib, "mllib_sweep_evaluation"
    )


def kmeans_final_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Fit k clusters and return each article's cluster, standardised centroid and distance."""
    articles = read_stored_articles(spark, data_dir, out_dir)
    fit, centroids = _fit(articles, k)
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "cluster").alias(
        "centre"
    )
    clustered = fit.model.assign(articles)
    return clustered.select("url_hash", "url", "title", "cluster", centroid, "distance")


def fit_save_and_assign(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = "fitted",
    ks: Sequence[int] = K_RANGE,
    refit: bool = True,
) -> DataFrame:
    """Fit and save a model, then reload it to assign stored and newly scraped articles to clusters.

    The model with the best silhouette score across ``ks`` is saved with its scaler to ``models``,
    where other jobs can load it by name. If ``refit`` is false, the existing model of that name is
    used. ``doc_seq`` is null for stored articles. An empty store produces no model and no rows.
    """
    out_dir = output_folder(spark, out_dir)
    articles = read_stored_articles(spark, data_dir, out_dir).select(
        "url_hash", "features"
    )
    if refit:
        with cached_points(articles) as points:
            _, fit, _ = Sweep.run(points, ks).best()
        save_model(spark, out_dir, model_name, fit.model, points.scaler)
    saved_models = read_fitted_models(spark, out_dir, model_name)
    if not saved_models and not refit:
        raise ValueError(f"no saved model is named {model_name}")
    model = saved_models.get(model_name, Model.of([], np.zeros(len(FEATURES))))
    scraped = clean(read_table(spark, data_dir, "scraped_features"))
    df = articles.unionByName(scraped, allowMissingColumns=True).filter(
        F.lit(bool(saved_models))
    )
    centroid = F.get(
        F.lit(model.centres.tolist()).cast("array<array<double>>"), "cluster"
    )
    assigned = model.assign(df).withColumns(
        {"k": F.lit(len(model.centres)), "centre": centroid}
    )
    return assigned.select("url_hash", "doc_seq", "k", "cluster", "centre", "distance")


def kmeans_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Fit a model and return its centroids in both standardised and original units."""
    fit, scaled_centroids = _fit(read_stored_articles(spark, data_dir, out_dir), k)
    rows = zip(
        fit.model.clusters, scaled_centroids, fit.model.centres, fit.sizes, fit.errors
    )
    return create_local_dataframe(
        spark, (dict(zip(_CENTRE_COLUMNS, row)) for row in rows), _CENTRE_COLUMNS
    )


def kmeans_best_of_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 4,
    restarts: int = 10,
) -> DataFrame:
    """Fit from several random initialisations to reduce the risk of a poor local optimum.

    Returns one row per restart and flags the one with the lowest WSSSE as the best.
    """
    seeds = range(1, restarts + 1)
    with cached_points(read_stored_articles(spark, data_dir, out_dir)) as points:
        initial_models = init_random_centroids(
            points, points.scaler.weights(), [k], seeds=seeds, attempts=1
        )
        fits = dict(
            zip(
                seeds,
                (fit.largest_first() for fit in run_lloyd(points, initial_models)),
            )
        )
    best_seed = min(fits, key=lambda seed: fits[seed].wssse)
    records = [
        {
            "start_no": seed,
            **describe_fit(fit, points.scaler.mean),
            "is_best": seed == best_seed,
        }
        for seed, fit in fits.items()
    ]
    return create_local_dataframe(spark, records, _RESTART_COLUMNS)


def kmeans_refine_saved_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_names: Sequence[str] = ("current", "previous"),
) -> DataFrame:
    """Refit saved models, warm-starting from their centroids to keep cluster IDs stable.

    Returns one row per centroid, in original units. Centroids of empty clusters are unchanged.
    """
    with cached_points(read_stored_articles(spark, data_dir, out_dir)) as points:
        models = read_models(
            spark, data_dir, out_dir, points.scaler.weights(), *model_names
        )
        fits = run_lloyd(points, list(models.values()), tolerance=0)
    records = [
        {"model_name": name, **centroid, "wssse": wssse}
        for name, fit in zip(models, fits)
        for centroid, wssse in zip(centre_records(fit.model, fit.sizes), fit.errors)
    ]
    return create_local_dataframe(
        spark, records, _REFINED_CENTRE_COLUMNS
    ).withColumnRenamed("cluster_no", "cluster")


def kmeans_farthest_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster with deterministic farthest-first initialisation from the lowest ``url_hash``."""
    articles = read_stored_articles(spark, data_dir, out_dir).select(
        "url_hash", "features"
    )
    seed_centroids = [row.features for row in articles.orderBy("url_hash").take(1)]
    with cached_points(articles) as points:
        initial_model = add_farthest_centroids(
            articles, Model.of(seed_centroids, points.scaler.weights()), k, "url_hash"
        )
        [fit] = run_lloyd(points, [initial_model], tolerance=0)
    return fit.model.assign(articles).drop("features")


def kmeans_per_site(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster articles with a separate scaler and model for each site.

    Cluster IDs start at 0 within each site. Articles whose URL has no site are excluded.
    """
    articles = read_stored_articles(spark, data_dir, out_dir).select(
        "url_hash", site(), "features"
    )
    return cluster_per_group(articles, "url_hash", "site", k, len(FEATURES))


def kmeans_fit_on_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Fit on a random sample to reduce cost on large stores, then assign all articles to clusters.

    The scaler is fitted on all articles; ``in_sample`` flags the rows used to fit the centroids.
    """
    articles = read_stored_articles(spark, data_dir, out_dir)
    scaler = Scaler.fit(articles)
    fraction = max(SAMPLE_FRACTION, MIN_SAMPLE_SIZE / max(scaler.n, 1))
    articles = articles.withColumn(
        "in_sample", uniform_by_key("url_hash", "sample") < fraction
    )
    with cached_points(articles.filter("in_sample")) as sample:
        [fit] = fit_kmeans(sample, [k], scaler.weights())
    return fit.model.assign(articles).select("url_hash", "in_sample", "cluster")


def _read_embeddings(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", width)
    )
    return vectors.withColumn("features", F.col("embedding").cast("array<double>"))


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Standardise and cluster embeddings, returning each vector's cluster and cluster size.

    Vectors with the wrong dimension, or with missing or infinite values, are excluded.
    """
    vectors = _read_embeddings(spark, data_dir, width)
    fit, _ = _fit(vectors, k, width)
    cluster_size = F.get(F.lit(fit.sizes.tolist()).cast("array<bigint>"), "cluster")
    clustered = vectors.select(
        "vec_id", nearest_centroid_wide(fit.model).alias("cluster")
    )
    return clustered.withColumn("cluster_size", cluster_size)


def embedding_label_quality(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Compute the silhouette score and WSSSE for each existing embedding label.

    Distances are unscaled. Rows without a label or without a complete, finite vector are excluded.
    """
    labelled = _read_embeddings(spark, data_dir, width).filter(F.isnotnull("label"))
    vectors = labelled.select(F.col("label").alias("cluster"), "features")
    cluster_stats = checkpoint(compute_cluster_stats(vectors))
    scored = with_silhouettes(vectors, cluster_stats, np.ones(width))
    silhouette_sums = scored.groupBy("cluster").agg(F.sum("silhouette").alias("total"))
    label_stats = checkpoint(
        cluster_stats.drop("mean").join(silhouette_sums, "cluster")
    )
    total_variance = F.aggregate("variance", F.lit(0.0), lambda acc, x: acc + x)
    return label_stats.select(
        F.col("cluster").alias("label"),
        "n",
        (F.col("n") * total_variance).alias("wssse"),
        (F.col("total") / F.col("n")).alias("silhouette"),
        label_stats.agg(F.sum("total") / F.sum("n"))
        .scalar()
        .alias("overall_silhouette"),
    )
