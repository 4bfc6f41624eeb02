"""Clustering jobs that read JSON lines and produce labelled cluster profiles and CSV exports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.clustering.lloyd import fit_kmeans
from pagestrata.clustering.model import Fit, Model
from pagestrata.clustering.points import cached_points
from pagestrata.clustering.sweep import K_RANGE, Fitter, Sweep
from pagestrata.functions.labels import profile_label
from pagestrata.functions.urls import url_hash
from pagestrata.operators.extraction import extract_latest_features, filter_loaded
from pagestrata.operators.keyed import top_per_key
from pagestrata.plans.collection import collect_articles
from pagestrata.plans.saved_models import EXAMPLES_PER_CLUSTER
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES
from pagestrata.sources import cluster_files, files
from pagestrata.sources.exports import read_lines, write_documents, write_lines
from pagestrata.sources.feature_lines import load_articles
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import read_store
from pagestrata.sources.tables import read_table
from pagestrata.workspace import output_folder, create_local_dataframe

_PROFILE = {"cluster": "int", "n": "bigint", **NUMERIC_FEATURES}


class ClusteringResult(NamedTuple):
    """Cluster assignments (one row per article) and profiles (one row per cluster)."""

    articles: DataFrame
    profiles: DataFrame


def _build_profiles(spark: SparkSession, fit: Fit) -> DataFrame:
    """Label the non-empty clusters, reusing the sizes and means from the fit's last iteration."""
    cluster_stats = zip(fit.model.clusters, fit.sizes, *fit.means.T)
    profiles = create_local_dataframe(
        spark, (dict(zip(_PROFILE, values)) for values in cluster_stats), _PROFILE
    )
    return profiles.filter(F.col("n") > 0).select("*", profile_label())


def _describe_clusters(
    articles: DataFrame, profiles: DataFrame, model: Model
) -> list[dict]:
    example_struct = F.struct(
        "title", "url", "page_length_chars", "num_sections"
    ).alias("shown")
    nearest = top_per_key(
        articles, "cluster", ["distance", "url"], EXAMPLES_PER_CLUSTER, "example_no"
    )
    examples = sorted(nearest.select("cluster", "example_no", example_struct).collect())
    return [
        {
            "cluster": profile.cluster,
            "label": profile.label,
            "size": profile.n,
            "centre": dict(zip(FEATURES, model.centres[profile.cluster].tolist())),
            "examples": [
                row.shown.asDict() for row in examples if row.cluster == profile.cluster
            ],
        }
        for profile in sorted(profiles.collect())
    ]


def cluster_json_lines(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    scaling: bool = True,
    ks: Sequence[int] = K_RANGE,
    fitter: Fitter = fit_kmeans,
    prefix: str = "",
) -> ClusteringResult:
    """Load and clean JSON lines files, choose k by silhouette score, and cluster the articles.

    Writes the CSV exports ``evaluation``, ``profiles`` and ``results``, and ``clustering.json``
    with row counts, feature statistics and each cluster's centre, size, label and examples. All
    four names begin with ``prefix``.
    """
    out_dir = output_folder(spark, out_dir)
    articles, row_counts = load_articles(read_lines(spark, paths))
    with cached_points(articles) as points:
        sweep = Sweep.run(points, ks, scaling, fitter)
    k, fit, silhouette = sweep.best()
    articles = fit.model.assign(articles)
    profiles = _build_profiles(spark, fit)

    report = {
        **row_counts,
        "features": points.scaler.describe(),
        "scaling": scaling,
        "k": k,
        "silhouette": silhouette,
        "clusters": _describe_clusters(articles, profiles, fit.model),
    }
    write_report(spark, out_dir, f"{prefix}clustering", report)
    cluster_files.write_evaluation(sweep.table(spark), f"{out_dir}/{prefix}evaluation")
    cluster_files.write_profiles(profiles, f"{out_dir}/{prefix}profiles")
    cluster_files.write_results(articles, f"{out_dir}/{prefix}results")
    best_fit_cols = F.lit(k).alias("k"), F.lit(silhouette).cast("double").alias(
        "silhouette"
    )
    return ClusteringResult(
        articles.select("url", "title", *FEATURES, "cluster", *best_fit_cols), profiles
    )


def cluster_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scaling: bool = True,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Restore the archived export lines to JSON lines files, and run the clustering job on them."""
    out_dir = output_folder(spark, out_dir)
    prefix = "" if scaling else "unscaled_"
    lines_path = f"{out_dir}/{prefix}lines"
    write_lines(read_table(spark, data_dir, "feature_lines"), lines_path)
    return cluster_json_lines(
        spark, [lines_path], out_dir, scaling, ks, prefix=prefix
    ).articles


def cluster_articles_unscaled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Run the clustering job without scaling, leaving features in their original units."""
    return cluster_articles(spark, data_dir, out_dir, scaling=False, ks=ks)


def collect_and_cluster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Run the collection job, cluster the exported store, and return the cluster profiles."""
    out_dir = output_folder(spark, out_dir)
    collect_articles(spark, data_dir, out_dir)
    export_path = f"{out_dir}/features"
    return cluster_json_lines(
        spark, [export_path], out_dir, ks=ks, prefix="store_"
    ).profiles


def cluster_saved_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = K_RANGE,
) -> DataFrame:
    """Extract, export and cluster the features of the latest snapshots, and return the profiles.

    Each page's title comes from the first stored link to it. If the previous run was interrupted
    after completing its export, this run resumes from that export.
    """
    out_dir = output_folder(spark, out_dir)
    export_path = f"{out_dir}/page_features"
    success_marker = f"{files.current_folder(export_path)}/_CLUSTERED"
    if files.exists(spark, success_marker) or not files.exists(
        spark, files.current_folder(export_path)
    ):
        links = read_store(spark, data_dir, out_dir, "link_store")
        titles = links.groupBy("url").agg(F.min_by("title", "link_id").alias("title"))
        pages = filter_loaded(
            extract_latest_features(read_table(spark, data_dir, "article_pages"))
        )
        documents = pages.join(titles, "url", "left").select("*", url_hash())
        write_documents(
            documents.withColumnRenamed("fetched_at", "scraped_at"), export_path
        )
    profiles = cluster_json_lines(
        spark, [export_path], out_dir, ks=ks, prefix="page_"
    ).profiles
    files.write_text(spark, success_marker, "")
    return profiles
