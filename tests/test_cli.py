"""CLI tests, run in-process with the test Spark session."""

import pytest

from pagestrata.catalogue import discover_jobs
from pagestrata.cli import main
from pagestrata.sources.exports import resolve_export_path
from tests.odd_rows import SITE, entry
from tests.support import Tables, report


def test_collect_then_cluster(spark, small, out):
    assert (
        main(["collect", "--data", small.path, "--out", out, "--target-count", "5"])
        == 0
    )
    assert (
        main(
            ["cluster", f"{out}/features", "--out", out, "--no-scaling", "--k-max", "3"]
        )
        == 0
    )
    summary = report(out, "clustering")
    assert summary["rows_before_cleaning"] == report(out, "store_rows")["feature_store"]
    assert summary["scaling"] is False and summary["k"] in (2, 3)


def test_failed_experiment_returns_nonzero_exit_code(spark, tmp_path, out):
    empty_data_dir = Tables.create(tmp_path / "tables").path
    assert (
        main(["experiments", "--data", empty_data_dir, "--out", out, "--only", "1"])
        == 0
    )
    assert (
        main(
            ["experiments", "--data", empty_data_dir, "--out", out, "--only", "1", "2"]
        )
        == 1
    )


@pytest.mark.parametrize("job", ["store_counts", "compare_rate_policies"])
def test_runs_job_by_name(spark, small, out, job):
    assert main(["run", job, "--data", small.path, "--out", out]) == 0
    assert spark.read.parquet(resolve_export_path(spark, f"{out}/{job}")).count() == 2


def test_job_parameters_are_applied_and_validated(spark, small, out):
    command = ["run", "kmeans_centres", "--data", small.path, "--out", out]
    assert main([*command, "--set", "k=3"]) == 0
    assert spark.read.parquet(f"{out}/kmeans_centres/current").count() == 3
    with pytest.raises(SystemExit, match="no parameter ks"):
        main([*command, "--set", "ks=[3]"])


def test_harvest_from_url_then_scrape_link_file(spark, odd, out):
    path_args = ["--data", odd.path, "--out", out]
    assert main(["harvest", f"{SITE}/a#top", "--target-count", "2", *path_args]) == 0
    assert main(["scrape", f"{out}/start_lists", *path_args]) == 0
    scraped_df = spark.read.parquet(f"{out}/scrape_link_files/current").orderBy(
        "link_pos"
    )
    assert [row.url for row in scraped_df.collect()] == [entry(1), entry(2)]


def test_lists_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert all(description.endswith(".") for description in descriptions.values())
