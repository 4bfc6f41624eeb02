"""Streaming feature statistics, cluster assignments and centre updates for new documents."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.vectors import mean_vector
from pagestrata.operators.cleaning import clean
from pagestrata.operators.statistics import aggregate_per_column, summary
from pagestrata.schemas import FEATURES
from pagestrata.sources.feature_lines import ARTICLE_FIELDS, parse_lines
from pagestrata.sources.models import CURRENT_MODEL, ModelState, read_model_with_scaling
from pagestrata.sources.tables import stream_table
from pagestrata.streaming.running import (
    append_stream,
    for_each_batch,
    upsert_aggregates,
)
from pagestrata.workspace import output_folder


def _open_model(
    spark: SparkSession, data_dir: str, out_dir: str, path: str, model_name: str
) -> ModelState:
    """Snapshot the saved model on the first run, so its scaling stays fixed as the store grows."""
    state = ModelState(spark, path)
    if not state.label():
        model = read_model_with_scaling(spark, data_dir, out_dir, model_name)
        state.save(model, np.zeros(len(model.centres), np.int64), "start")
    return state


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append cleaned lines to ``clean_lines`` and update ``statistics`` incrementally."""
    out_dir = output_folder(spark, out_dir)
    path = f"{out_dir}/clean_lines"
    articles = clean(
        parse_lines(stream_table(spark, data_dir, "feature_lines"), ARTICLE_FIELDS)
    )
    clean_lines = append_stream(articles.select("line_id", *ARTICLE_FIELDS), path)
    stream = spark.readStream.schema(clean_lines.schema).parquet(path)
    statistics = upsert_aggregates(
        aggregate_per_column(stream, summary), f"{out_dir}/statistics", "feature"
    )
    # There is no state until the first file arrives, so aggregate the empty table instead.
    return (
        aggregate_per_column(clean_lines, summary)
        if statistics.isEmpty()
        else statistics
    )


def stream_assign_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Assign each new document to its nearest saved centre and append it to ``assignments``."""
    out_dir = output_folder(spark, out_dir)
    state = _open_model(
        spark, data_dir, out_dir, f"{out_dir}/assigning_model", model_name
    )
    model, _ = state.load()
    assigned = model.assign(clean(stream_table(spark, data_dir, "scraped_features")))
    assignments = assigned.select("doc_seq", "url_hash", "cluster", "distance")
    return append_stream(assignments, f"{out_dir}/assignments")


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Update each centre per micro-batch to the running mean of all documents assigned to it.

    Centres and sizes are saved to ``moving_model`` after each batch. The result depends on arrival
    order, since each document is assigned to the centre that is nearest when it is processed.
    """
    out_dir = output_folder(spark, out_dir)
    path = f"{out_dir}/moving_model"
    state = _open_model(spark, data_dir, out_dir, path, model_name)

    def process_batch(articles: DataFrame, batch_label: str) -> None:
        if state.label() == batch_label:
            return
        model, sizes = state.load()
        clusters = model.assign(articles).groupBy("cluster")
        for cluster, n, mean in clusters.agg(
            F.count("*"), mean_vector(len(FEATURES))
        ).collect():
            index = model.clusters.index(cluster)
            sizes[index] += n
            weight = n / sizes[index]
            model.centres[index] = (1 - weight) * model.centres[
                index
            ] + weight * np.array(mean)
        state.save(model, sizes, batch_label)

    documents = stream_table(spark, data_dir, "scraped_features")
    for_each_batch(clean(documents).select("features"), path, process_batch)
    return state.table().select(F.col("cluster_no").alias("cluster"), "n", *FEATURES)
