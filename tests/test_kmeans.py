"""Tests for k-means fitting: pass counts, partitioning independence and parity with MLlib."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pytest import approx

from pagestrata.clustering.grouped import cluster_per_group
from pagestrata.clustering.lloyd import MAX_ITERATIONS, TOLERANCE, fit_kmeans, run_lloyd
from pagestrata.clustering.mllib import fit_with_mllib
from pagestrata.clustering.points import Points, cached_points
from pagestrata.clustering.starts import init_random_centroids
from pagestrata.clustering.sweep import Sweep
from pagestrata.operators.statistics import Scaler
from pagestrata.sources.prepared import read_stored_articles


def _vectors(spark, num_rows: int, *exprs: str):
    features = F.array(*(F.expr(expr).cast("double") for expr in exprs))
    return spark.range(num_rows).withColumn("features", features)


def _fit(df, ks):
    with cached_points(df, width=2) as points:
        return fit_kmeans(points, ks, points.scaler.weights())


@pytest.fixture
def scattered(spark):
    return _vectors(
        spark, 20_000, "pmod(hash(id), 1000)", "pow(pmod(hash(-id), 30), 3)"
    )


def test_fit_is_independent_of_partitioning_and_row_order(scattered):
    [first] = _fit(scattered.coalesce(1), [5])
    [second] = _fit(scattered.repartition(7).sortWithinPartitions(F.desc("id")), [5])
    assert np.array_equal(first.model.centres, second.model.centres)


def test_fit_is_unchanged_after_cache_is_cleared(spark, scattered):
    with cached_points(scattered, width=2, partitions=3) as points:
        [before] = fit_kmeans(points, [3], points.scaler.weights())
        spark.catalog.clearCache()
        [after] = fit_kmeans(points, [3], points.scaler.weights())
    assert np.array_equal(before.model.centres, after.model.centres)


def test_all_models_share_data_passes(scattered):
    total_patch = mock.patch.object(
        Points, "total", autospec=True, side_effect=Points.total
    )
    with cached_points(scattered, width=2) as points, total_patch as total_spy:
        initial_models = init_random_centroids(
            points, points.scaler.weights(), range(2, 9)
        )
        assert total_spy.call_count == 1
        total_spy.reset_mock()
        run_lloyd(points, initial_models)
    assert total_spy.call_count <= MAX_ITERATIONS + 1


def test_centroids_converge_within_tolerance(scattered):
    [fit] = _fit(scattered, [2])
    centroid_shifts = np.linalg.norm(
        (fit.means - fit.model.centres) * fit.model.weights, axis=1
    )
    assert centroid_shifts.max() <= TOLERANCE


def test_restarts_use_distinct_initial_centroids(spark, small):
    with cached_points(read_stored_articles(spark, small.path)) as points:
        initial_models = init_random_centroids(
            points, points.scaler.weights(), [4], range(1, 11), attempts=1
        )
    assert len({frozenset(map(tuple, model.centres)) for model in initial_models}) == 10


def test_rare_vectors_in_large_group_form_singleton_clusters(spark):
    df = _vectors(
        spark, 100_000, "CASE id WHEN 7 THEN 1500 WHEN 9 THEN 9e5 ELSE 1000 END", "3"
    )
    clustered_df = cluster_per_group(
        df.withColumn("site", F.lit("a")), "id", "site", 3, width=2
    )
    assert sorted(n for _, n in clustered_df.groupBy("cluster").count().collect()) == [
        1,
        1,
        99_998,
    ]


def test_unique_points_among_duplicates_form_singleton_clusters(spark):
    df = _vectors(
        spark, 100_000, "CASE id WHEN 7 THEN 1e9 WHEN 9 THEN 1 ELSE 0 END", "3"
    )
    [fit] = _fit(df, [4])
    assert fit.sizes.tolist() == [99_998, 1, 1]


def test_constant_feature_has_zero_weight_despite_rounding_error(spark):
    scaler = Scaler.fit(_vectors(spark, 1_000, "0.1", "id").repartition(13), width=2)
    assert scaler.weights()[0] == 0 and scaler.weights()[1] > 0


def test_cache_is_released_after_fit(spark, scattered):
    _fit(scattered, [2])
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_mllib_fitter_and_metrics_match_reference_mllib_job(spark, small):
    articles_df = read_stored_articles(spark, small.path)
    raw_df = articles_df.select(array_to_vector("features").alias("raw"))
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled_df = scaler.fit(raw_df).transform(raw_df)
    model = KMeans(k=3, seed=42).fit(scaled_df)

    with cached_points(articles_df) as points:
        _, fit, silhouette = Sweep.run(points, [3], fitter=fit_with_mllib).best()
    assert fit.sizes.tolist() == model.summary.clusterSizes
    assert fit.wssse == approx(model.summary.trainingCost)
    assert silhouette == approx(
        ClusteringEvaluator().evaluate(model.transform(scaled_df))
    )


def test_data_pass_uses_bounded_batch_sizes(spark, monkeypatch):
    def iter_batch_sizes(batches, _):
        return (batch.nbytes for batch in batches)

    monkeypatch.setattr("pagestrata.clustering.points._unpacked", iter_batch_sizes)
    df = _vectors(spark.newSession(), 2_000_000, "id", "-id")
    with cached_points(df, width=2, partitions=1) as points:
        total_bytes, num_oversized = points.total(
            lambda size: np.array([size, size > 4 << 20]), 2
        )
    assert total_bytes >= 32_000_000
    assert num_oversized == 0
