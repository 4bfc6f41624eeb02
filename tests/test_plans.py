"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from pagestrata.plans import documents, features, fetch_log, links, pages, saved_models


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_length_filter_is_pushed_down_and_columns_are_pruned(spark, small):
    plan = get_executed_plan(features.describe_features(spark, small.path))
    assert "GreaterThan(page_length_chars,100)" in plan
    assert "first_paragraph" not in plan


@pytest.mark.parametrize(
    "job",
    [
        features.scale_new_documents,
        features.standardize_features,
        saved_models.assign_saved_centres,
    ],
)
def test_scaling_and_assignment_avoid_shuffles_joins_and_python_udfs(spark, small, job):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_executed_plan(job(spark, small.path))
    )


@pytest.mark.parametrize(
    "job",
    [
        documents.unique_key_violations,
        fetch_log.paired_wait_outcomes,
        fetch_log.retry_candidates,
        links.first_seen_links,
        links.link_page_lookup,
        pages.article_first_paragraphs,
        saved_models.cluster_moves_after_upsert,
    ],
)
def test_uses_partial_aggregation_before_shuffle(spark, small, job):
    plan = get_executed_plan(job(spark, small.path))
    assert "partial_" in plan
    assert not re.search("Window|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [saved_models.cluster_examples, saved_models.cluster_outliers]
)
def test_top_n_uses_partial_limit_and_filters_do_not_recompute_distances(
    spark, small, job
):
    plan = get_executed_plan(job(spark, small.path))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Filter .*POWER", plan)


@pytest.mark.parametrize(
    "job",
    [
        pages.extract_article_features,
        pages.category_profiles,
        pages.page_outcomes_by_site,
    ],
)
def test_each_page_is_parsed_once(spark, small, job):
    assert get_executed_plan(job(spark, small.path)).count("ArrowEvalPython") == 1
