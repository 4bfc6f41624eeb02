"""CSV exports for clustering: evaluation metrics per k, cluster profiles and article results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.schemas import FEATURES, NUMERIC_FEATURES
from pagestrata.sources.exports import read_csv, write_csv

_RESULT_COLUMNS = {
    "url": "string",
    "title": "string",
    "cluster": "int",
    **NUMERIC_FEATURES,
}


def _write_summary(df: DataFrame, path: str) -> None:
    """Write a per-k or per-cluster summary as a single CSV file, sorted by its first column."""
    write_csv(df.coalesce(1).sortWithinPartitions(df.columns[0]), path)


def write_evaluation(sweep_df: DataFrame, path: str) -> None:
    """Write the silhouette score, WSSSE and cluster sizes (as a JSON map) for each k."""
    entries = F.transform(
        "cluster_sizes", lambda size, cluster: F.struct(cluster, size)
    )
    sizes_json = F.to_json(F.map_from_entries(entries)).alias("cluster_sizes")
    _write_summary(sweep_df.select("k", "silhouette", "wssse", sizes_json), path)


def write_profiles(profiles_df: DataFrame, path: str) -> None:
    """Write each cluster's feature means."""
    _write_summary(profiles_df.select("cluster", *FEATURES), path)


def write_results(articles_df: DataFrame, path: str) -> int:
    """Write each article with its cluster and features, and return the number of rows."""
    return write_csv(articles_df.select(*_RESULT_COLUMNS), path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export of per-article clustering results."""
    return read_csv(spark, path, _RESULT_COLUMNS)
