"""Test the code paths for skewed keys and large join inputs, which small tables never trigger."""

from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagestrata.clustering import grouped, points, silhouette
from pagestrata.operators import chains, extraction, keyed
from pagestrata.operators.ordered import with_previous, with_running_total
from pagestrata.plans import (
    collection,
    documents,
    fetch_log,
    fitting,
    links,
    listings,
    pages,
)
from pagestrata.streaming.collection import stream_new_links, stream_upsert_documents
from tests.support import assert_same_rows, collect_records

ROWS = 30_000


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark, unmerged):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 700)
    return spark.range(ROWS).withColumn("key", key)


def _max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(
    skewed, hot_key, monkeypatch
):
    monkeypatch.setattr(keyed, "HOT_KEY_ROWS", 1_000)
    df = skewed.replace(0, hot_key, "key")
    key_counts = df.groupBy("key").agg(F.count("*").alias("size"))
    joined = keyed.salted_join(df, key_counts, ["key"], "id")
    assert_same_rows(joined, collect_records(df.join(key_counts, "key", "left")))
    assert _max_partition_size(joined.checkpoint()) < ROWS / 3


def test_fan_out_join_distributes_output_despite_small_input(spark):
    df = spark.range(3_000, numPartitions=1).withColumn("key", F.col("id") < 0)
    right_df = spark.range(10, numPartitions=1).select((F.col("id") < 0).alias("key"))
    joined = keyed.fan_out_join(df, right_df, ["key"], "id").checkpoint()
    assert joined.count() == ROWS
    assert _max_partition_size(joined) < ROWS / 2


@pytest.mark.parametrize(
    "keys_per_word, most_strays", [(5, 0.04), (15, 0.2), (3_000, 1)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, keys_per_word, most_strays
):
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", 3_000 // keys_per_word)
    candidates = keyed.bloom_prefilter(
        spark.range(ROWS), spark.range(3_000), ["id"], 3_000
    )
    assert candidates.filter("id < 3000").count() == 3_000
    assert candidates.filter("id >= 3000").count() <= most_strays * (ROWS - 3_000)


def test_bloom_prefilter_is_skipped_when_it_would_saturate(spark):
    df = spark.range(10)
    assert keyed.bloom_prefilter(df, spark.range(3), ["id"], 300_000_000) is df


@pytest.mark.parametrize("filter_words", [1, 100, 10_000])
def test_bloom_anti_join_is_exact_for_any_filter_size(spark, monkeypatch, filter_words):
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", filter_words)
    df = spark.range(3_000).selectExpr(
        "nullif(id, 0) AS key", "id AS word", "id AS bits"
    )
    unmatched = keyed.bloom_anti_join(
        df, df.filter("word % 3 = 0").checkpoint(), ["key"], 1_000
    )
    assert_same_rows(unmatched, collect_records(df.filter("word % 3 > 0")))


def test_bloom_left_join_matches_standard_left_join(spark, monkeypatch):
    monkeypatch.setattr(keyed, "FEW_KEYS", 0)
    df = spark.range(3_000).selectExpr("nullif(id, 0) AS key", "id AS word")
    right_df = spark.range(0, 3_000, 30).selectExpr("id AS key", "-id AS bits")
    joined = keyed.bloom_left_join(df, right_df, ["key"], 100)
    assert_same_rows(joined, collect_records(df.join(right_df, "key", "left")))


def test_prefilter_drops_rare_old_snapshots_when_latest_exceed_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", 10)
    snapshots = spark.range(ROWS).selectExpr(
        "id AS page_id", "string(id % 29900) AS url", "0 AS fetched_at"
    )
    stats = (
        extraction.prefilter_latest_snapshots(snapshots)
        .selectExpr("min(page_id)", "count(*)")
        .first()
    )
    assert stats == (100, ROWS - 100)


def test_prefilter_drops_old_snapshots_of_hot_urls_when_saturated(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(extraction, "HOT_URLS", 10)
    snapshots = spark.range(ROWS).selectExpr(
        "id AS page_id",
        "if(id < 10000, 'hot', string(id div 2)) AS url",
        "0 AS fetched_at",
    )
    candidates = extraction.prefilter_latest_snapshots(snapshots)
    assert [row.page_id for row in candidates.filter("url = 'hot'").collect()] == [
        9_999
    ]
    assert candidates.count() == ROWS - 9_999


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total_matches_window_sum_across_partitions(skewed, keys):
    totals = with_running_total(skewed, keys, ["id"], F.col("id"), "total")
    expected = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*keys).orderBy("id"))
    )
    assert_same_rows(totals.select(*expected.columns), collect_records(expected))


def test_with_previous_matches_lag_across_partitions(skewed):
    result = with_previous(skewed, ["key"], ["id"], ["id"]).select("id", "previous")
    previous = F.lag(F.struct("id")).over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(
        result, collect_records(skewed.select("id", previous.alias("previous")))
    )


def test_long_cyclic_chain_has_bounded_iterations_and_plan_size_estimate(spark):
    next_url_expr = f"string((id + 1) % {ROWS}) AS next_url"
    edges = spark.range(ROWS).selectExpr("string(id) AS page_url", next_url_expr)
    with mock.patch.object(
        chains, "_longer_walks", wraps=chains._longer_walks
    ) as iteration_spy:
        walks = chains.walk_chains(spark.sql("SELECT '7' AS start_url"), edges)
    assert iteration_spy.call_count == 8
    assert (
        walks.count() == walks.filter(f"(hop + 7) % {ROWS} = page_url").count() == ROWS
    )
    assert (
        walks._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 1_000
    )


@pytest.mark.parametrize(
    "job",
    [
        collection.scrape_listed_articles,
        documents.audit_url_hashes,
        documents.insert_absent_documents,
        documents.upsert_batch_counters,
        fetch_log.approx_most_fetched_urls,
        fetch_log.rates_by_site_and_delay,
        fetch_log.retry_candidates,
        fitting.embedding_label_quality,
        fitting.kmeans_centres,
        fitting.kmeans_per_site,
        links.link_page_lookup,
        listings.harvest_category_links,
        listings.harvest_stop_reasons,
        listings.walk_listing_chains,
        pages.article_visible_text,
        pages.snapshot_changes,
        pages.stale_store_documents,
        stream_new_links,
        stream_upsert_documents,
    ],
)
def test_large_data_plans_return_same_rows(spark, odd, job, monkeypatch, request):
    expected = collect_records(job(spark, odd.path))
    request.getfixturevalue("unmerged")
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(chains, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(keyed, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(keyed, "HOT_FAN_OUT_ROWS", 1)
    monkeypatch.setattr(grouped, "BROADCAST_MODELS", 0)
    monkeypatch.setattr(grouped, "FEW_GROUPS", 0)
    monkeypatch.setattr(points, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(points, "DIRECTLY_SUMMED_TASKS", 0)
    monkeypatch.setattr(silhouette, "CLUSTERS_PER_PASS", 1)
    assert_same_rows(job(spark, odd.path), expected)
