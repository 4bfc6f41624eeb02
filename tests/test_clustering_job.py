"""End-to-end tests for the clustering job, from JSON Lines input to exports."""

import csv
import io
import json
from unittest import mock

import pytest
from pytest import approx

from pagestrata.plans import clustering
from pagestrata.plans.lines_sql import CLEAN_FEATURE_LINES
from pagestrata.plans.saved_models import export_cluster_results
from pagestrata.schemas import FEATURES
from pagestrata.sources.cluster_files import read_results
from tests import plain_clusters as plain
from tests import plain_pages
from tests.support import (
    assert_same_rows,
    exported_objects,
    exported_text,
    only,
    collect_records,
    report,
    stopping_at,
)

ARTICLE_COLUMNS = ("url", "title", *FEATURES)


def _csv_rows(path: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(exported_text(path))))


@pytest.mark.parametrize(
    "job", [clustering.cluster_articles, clustering.cluster_articles_unscaled]
)
def test_exported_lines_are_clustered(spark, tables, out, job):
    scaling = job is clustering.cluster_articles
    result = job(spark, tables.path, out)
    expected = [
        only(line, *ARTICLE_COLUMNS) for line in tables.sql(CLEAN_FEATURE_LINES)
    ]
    assert_same_rows(result.select(*ARTICLE_COLUMNS), expected)

    prefix = "" if scaling else "unscaled_"
    rows = collect_records(result)
    summary = report(out, f"{prefix}clustering")
    points = (
        plain.standardise(plain.feature_matrix(rows))
        if scaling
        else plain.feature_matrix(rows)
    )
    clusters = [row["cluster"] for row in rows]
    plain.assert_good_clusters(
        points, clusters, summary["k"], at_home=0.95, excess=1.75
    )
    assert summary["silhouette"] == approx(plain.mean_silhouette(points, clusters))
    assert all(
        only(row, "k", "silhouette") == only(summary, "k", "silhouette") for row in rows
    )
    assert summary["rows_after_cleaning"] == len(rows)

    evaluation = _csv_rows(f"{out}/{prefix}evaluation")
    best = max(evaluation, key=lambda fit: float(fit["silhouette"] or -2))
    assert int(best["k"]) == summary["k"]
    assert json.loads(best["cluster_sizes"]) == {
        str(c): clusters.count(c) for c in set(clusters)
    }


def test_reports_match_clusters_and_are_overwritten_on_rerun(spark, odd, out):
    clustering.cluster_articles(spark, odd.path, out, ks=[5])
    rows = collect_records(clustering.cluster_articles(spark, odd.path, out, ks=[3]))
    summary = report(out, "clustering")
    profiles = _csv_rows(f"{out}/profiles")
    assert (summary["lines"], summary["rows_before_cleaning"]) == (85, 72)
    assert summary["features"]["num_images"]["max"] == 150
    assert len(summary["clusters"]) == len(profiles) == 3
    for cluster_summary, csv_row in zip(summary["clusters"], profiles):
        members = [row for row in rows if row["cluster"] == int(csv_row["cluster"])]
        profile = plain.profile(members)
        assert [float(csv_row[name]) for name in FEATURES] == approx(
            [profile[n] for n in FEATURES]
        )
        assert (cluster_summary["size"], cluster_summary["label"]) == (
            profile["n"],
            profile["label"],
        )
        assert len(cluster_summary["examples"]) == min(3, len(members))
    exported_df = read_results(spark, f"{out}/results").drop("url", "title")
    assert_same_rows(exported_df, [only(row, "cluster", *FEATURES) for row in rows])


def test_saved_pages_are_clustered(spark, tables, out):
    pages = plain_pages.loaded_pages(tables.rows("article_pages")).values()
    articles = plain.articles([plain_pages.features(page["html"]) for page in pages])
    profiles_df = clustering.cluster_saved_pages(spark, tables.path, out)

    results_df = read_results(spark, f"{out}/page_results")
    assert_same_rows(
        results_df.select(*FEATURES), [only(article, *FEATURES) for article in articles]
    )
    rows = collect_records(results_df)
    clusters = [row["cluster"] for row in rows]
    points = plain.standardise(plain.feature_matrix(rows))
    k = report(out, "page_clustering")["k"]
    plain.assert_good_clusters(points, clusters, k, at_home=0.95, excess=1.75)
    expected = [
        {
            "cluster": cluster,
            **plain.profile([row for row in rows if row["cluster"] == cluster]),
        }
        for cluster in set(clusters)
    ]
    assert_same_rows(profiles_df, expected)
    links = sorted(tables.rows("link_store"), key=lambda link: -link["link_id"])
    titles = {link["url"]: link["title"] for link in links}
    exported = exported_objects(f"{out}/page_features")
    assert all(line["title"] == titles.get(line["url"]) for line in exported)


def test_export_is_reused_only_after_interrupted_run(spark, small, out):
    write_spy = mock.Mock(wraps=clustering.write_documents)
    with mock.patch.object(clustering, "write_documents", write_spy):
        with stopping_at("page_results/current"):
            clustering.cluster_saved_pages(spark, small.path, out, ks=[2])
        export_cluster_results(spark, small.path, out)
        clustering.cluster_saved_pages(spark, small.path, out, ks=[2])
        assert write_spy.call_count == 1
        clustering.cluster_saved_pages(spark, small.path, out, ks=[2])
        assert write_spy.call_count == 2


def test_clusters_are_independent_of_input_file_count(spark, small, tmp_path):
    lines = [row["line_text"] or "" for row in small.rows("feature_lines")]
    results = []
    for num_files in (1, 3, 7):
        files = [tmp_path / f"{i}-of-{num_files}.jsonl" for i in range(num_files)]
        for i, file in enumerate(files):
            file.write_text("\n".join(lines[i::num_files]))
        articles_df = clustering.cluster_json_lines(
            spark, list(map(str, files)), ks=[4]
        ).articles
        results.append(sorted(articles_df.select(*FEATURES, "cluster").collect()))
    assert results[0] == results[1] == results[2]
