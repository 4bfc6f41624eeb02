"""Experiments 4 to 6: benchmarks of loading and clustering strategies."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.clustering.lloyd import run_lloyd
from pagestrata.clustering.points import cached_points
from pagestrata.clustering.silhouette import find_best_index, compute_mean_silhouettes
from pagestrata.clustering.starts import init_random_centroids
from pagestrata.clustering.sweep import K_RANGE, Sweep
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.upserts import UPSERT_KEY, last_documents
from pagestrata.schemas import DOCUMENT_COLUMNS
from pagestrata.sources.feature_lines import load_articles
from pagestrata.sources.prepared import read_stored_articles
from pagestrata.sources.reports import write_report
from pagestrata.sources.stores import AppendTable, KeyedTable
from pagestrata.sources.tables import read_table
from pagestrata.timing import measured
from pagestrata.workspace import output_folder, scratch_folder, create_local_dataframe

PARTITION_COUNTS = (2, 4, 8, 16)
SCALING_KS = range(2, 6)
SCALING_MODES = {"with_scaling": True, "without_scaling": False}

_LOAD_MODE = {
    "mode": "string",
    **dict.fromkeys(("count_1", "count_2", "duplicates_created", "errors"), "bigint"),
    **dict.fromkeys(("seconds_1", "seconds_2"), "double"),
}
_CONFIGURATION = {
    "partitions": "int",
    "seconds": "double",
    "tasks": "bigint",
    "k": "int",
    "silhouette": "double",
}
_SCALING_FIT = {
    "mode": "string",
    "k": "int",
    "centres": "array<array<double>>",
    "silhouette": "double",
    "silhouette_scaled": "double",
    "is_best": "boolean",
}


def _load_twice(
    store: AppendTable | KeyedTable, load: Callable[[], object], errors: int
) -> dict:
    result = {"errors": errors}
    for run in (1, 2):
        with measured(store.spark) as metrics:
            load()
        result |= {
            f"count_{run}": store.read().count(),
            f"seconds_{run}": metrics["seconds"],
        }
    return {**result, "duplicates_created": result["count_2"] - result["count_1"]}


def load_mode_report(documents: DataFrame) -> dict:
    """Benchmark loading the documents twice into a new append-only table and a new keyed table."""
    spark = documents.sparkSession
    latest = last_documents(documents).select(*DOCUMENT_COLUMNS)
    null_key_count = documents.filter(F.isnull(UPSERT_KEY)).count()
    with scratch_folder(spark) as scratch_dir:
        append_table = AppendTable(
            spark, f"{scratch_dir}/simple_insert", DOCUMENT_COLUMNS
        )
        keyed_table = KeyedTable(
            spark, f"{scratch_dir}/upsert", DOCUMENT_COLUMNS, [UPSERT_KEY]
        )
        insert_stats = _load_twice(
            append_table, lambda: append_table.append(documents), errors=0
        )
        upsert_stats = _load_twice(
            keyed_table, lambda: keyed_table.put(latest), errors=null_key_count
        )
    return {
        "experiment": "load_modes",
        "simple_insert": insert_stats,
        "upsert": upsert_stats,
        "upsert_time_ratio": upsert_stats["seconds_1"] / insert_stats["seconds_1"],
    }


def partition_report(
    articles: DataFrame, counts: Sequence[int] = PARTITION_COUNTS
) -> dict:
    """Benchmark feature scaling, fitting and scoring at each partition count.

    Centroid initialisation is independent of partitioning, so all runs do the same work.
    """
    runs = []
    for num_partitions in counts:
        points_context = cached_points(articles, partitions=num_partitions)
        with measured(articles.sparkSession) as metrics, points_context as points:
            k, _, silhouette = Sweep.run(points, K_RANGE).best()
        runs.append(
            {"partitions": num_partitions, **metrics, "k": k, "silhouette": silhouette}
        )
    return {
        "experiment": "partition_counts",
        "articles": points.scaler.n,
        "configurations": runs,
        "fastest_partitions": min(runs, key=lambda run: run["seconds"])["partitions"],
    }


def scaling_report(articles: DataFrame, ks: Sequence[int] = SCALING_KS) -> dict:
    """Fit each k with and without feature scaling, sharing passes over the data.

    Silhouette scores from different feature spaces are not comparable, so each fit is also scored
    in the scaled space.
    """
    with cached_points(articles) as points:
        mode_weights = [
            points.scaler.weights(scaling) for scaling in SCALING_MODES.values()
        ]
        initial_models = [
            model
            for weights in mode_weights
            for model in init_random_centroids(points, weights, ks)
        ]
        fits = [fit.largest_first() for fit in run_lloyd(points, initial_models)]
        silhouettes = compute_mean_silhouettes(points, fits)
        scaled_silhouettes = compute_mean_silhouettes(
            points, fits, points.scaler.weights()
        )

    modes = {mode: {"fits": []} for mode in SCALING_MODES}
    for (mode, k), fit, *scores in zip(
        product(modes, ks), fits, silhouettes, scaled_silhouettes
    ):
        named_scores = dict(zip(("silhouette", "silhouette_scaled"), scores))
        modes[mode]["fits"].append(
            {"k": k, **named_scores, "centres": fit.model.centres.tolist()}
        )
    for mode in modes.values():
        mode["best_k"] = ks[
            find_best_index([fit["silhouette"] for fit in mode["fits"]])
        ]
    return {"experiment": "scaling_modes", "articles": points.scaler.n, **modes}


def compare_load_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the same documents twice in both insert and upsert modes, and count the duplicates.

    Both tables are written to storage, and row counts are measured by reading them back.
    """
    out_dir = output_folder(spark, out_dir)
    report = load_mode_report(read_table(spark, data_dir, "scraped_features"))
    write_report(spark, out_dir, "experiment_4", report)
    records = [{"mode": mode, **report[mode]} for mode in ("simple_insert", "upsert")]
    return create_local_dataframe(spark, records, _LOAD_MODE)


def compare_partition_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    counts: Sequence[int] = PARTITION_COUNTS,
) -> DataFrame:
    """Cluster the exported lines at each partition count and report the runtime and task count.

    The lines are parsed once up front. In a fresh session, the first run also includes Python
    worker startup time.
    """
    lines = read_table(spark, data_dir, "feature_lines").select("line_id", "line_text")
    articles, _ = load_articles(ensure_min_partitions(lines, "line_id"))
    report = partition_report(articles, counts)
    write_report(spark, output_folder(spark, out_dir), "experiment_5", report)
    return create_local_dataframe(spark, report["configurations"], _CONFIGURATION)


def compare_scaling_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the stored articles with and without scaling, and compare silhouette scores per k.

    Only ``silhouette_scaled`` is comparable across modes. Centroids are in original units.
    """
    report = scaling_report(read_stored_articles(spark, data_dir, out_dir))
    write_report(spark, output_folder(spark, out_dir), "experiment_6", report)
    records = [
        {"mode": mode, **fit, "is_best": fit["k"] == report[mode]["best_k"]}
        for mode in SCALING_MODES
        for fit in report[mode]["fits"]
    ]
    return create_local_dataframe(spark, records, _SCALING_FIT)
