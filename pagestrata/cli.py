"""Command-line interface to collect and cluster articles, run experiments or run a job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagestrata.catalogue import discover_jobs
from pagestrata.clustering.lloyd import fit_kmeans
from pagestrata.clustering.mllib import fit_with_mllib
from pagestrata.clustering.sweep import K_RANGE
from pagestrata.operators.harvest import DEFAULT_TARGET
from pagestrata.plans.clustering import cluster_json_lines
from pagestrata.plans.collection import collect_articles
from pagestrata.plans.experiment_suite import EXPERIMENTS, run_experiment_suite
from pagestrata.plans.processing_experiments import PARTITION_COUNTS
from pagestrata.session import session_builder
from pagestrata.sources.exports import write_parquet
from pagestrata.sources.reports import logger


def _run_collect(spark: SparkSession, args: argparse.Namespace) -> int:
    collect_articles(spark, args.data, args.out, args.target_count, args.upsert)
    return 0


def _run_cluster(spark: SparkSession, args: argparse.Namespace) -> int:
    ks = range(args.k_min, args.k_max + 1)
    fit_fn = fit_with_mllib if args.mllib else fit_kmeans
    clustering = cluster_json_lines(
        spark, args.files, args.out, args.scaling, ks, fit_fn
    )
    clustering.profiles.orderBy("cluster").show(args.k_max)
    return 0


def _run_experiments(spark: SparkSession, args: argparse.Namespace) -> int:
    results_df = run_experiment_suite(
        spark, args.data, args.out, args.only, args.partitions
    )
    results_df.drop("report_json").show()
    return 0 if results_df.filter("status = 'failed'").isEmpty() else 1


def _run_job_and_save(
    spark: SparkSession, args: argparse.Namespace, name: str, **options
) -> int:
    job = discover_jobs()[name]
    params = list(inspect.signature(job).parameters)[2:]
    if unknown := set(options) - set(params):
        raise SystemExit(
            f"{name} has no parameter {', '.join(sorted(unknown))}; it has {params}"
        )
    if "out_dir" in params:
        options["out_dir"] = args.out
    row_count = write_parquet(job(spark, args.data, **options), f"{args.out}/{name}")
    logger.info("%s: %d rows", name, row_count)
    return 0


def _run_harvest(spark: SparkSession, args: argparse.Namespace) -> int:
    options = {"start_urls": args.urls, "target_count": args.target_count}
    return _run_job_and_save(spark, args, "harvest_from_start_urls", **options)


def _run_scrape(spark: SparkSession, args: argparse.Namespace) -> int:
    return _run_job_and_save(spark, args, "scrape_link_files", path=args.path)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> int:
    return _run_job_and_save(
        spark, args, "fit_save_and_assign", model_name=args.name, ks=args.k
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    return _run_job_and_save(spark, args, args.job, **dict(args.set))


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagestrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs")

    def add_command(name: str, action, help_text: str, reads_tables: bool = True):
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--out", required=True, help="folder for stores, exports and reports"
        )
        if reads_tables:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        return subparser

    collect = add_command(
        "collect", _run_collect, "harvest, scrape, store and export articles"
    )
    collect.add_argument(
        "--target-count", type=int, default=DEFAULT_TARGET, metavar="LINKS"
    )
    collect.add_argument(
        "--append", dest="upsert", action="store_false", help="do not upsert"
    )

    harvest = add_command(
        "harvest", _run_harvest, "harvest article links from start urls"
    )
    harvest.add_argument(
        "urls", nargs="+", help="listing pages to start from, in order"
    )
    harvest.add_argument(
        "--target-count", type=int, metavar="LINKS", help="over all starts"
    )

    scrape = add_command(
        "scrape", _run_scrape, "scrape the articles that link files list"
    )
    scrape.add_argument("path", help="a JSON link list or a folder of them")

    fit = add_command(
        "fit", _run_fit, "fit and save a model, and assign articles by it"
    )
    fit.add_argument("name", help="the name to save the model under")
    fit.add_argument(
        "--k", type=int, nargs="+", default=K_RANGE, help="one or more values to try"
    )

    cluster = add_command(
        "cluster", _run_cluster, "cluster exported articles", reads_tables=False
    )
    cluster.add_argument(
        "files", nargs="+", help="JSON lines files, folders or exports"
    )
    cluster.add_argument("--no-scaling", dest="scaling", action="store_false")
    cluster.add_argument("--k-min", type=int, default=K_RANGE[0])
    cluster.add_argument("--k-max", type=int, default=K_RANGE[-1])
    cluster.add_argument(
        "--mllib", action="store_true", help="fit with MLlib's estimator"
    )

    experiments = add_command(
        "experiments", _run_experiments, "run all experiments or the chosen ones"
    )
    experiments.add_argument("--only", type=int, nargs="+", choices=EXPERIMENTS)
    experiments.add_argument(
        "--partitions", type=int, nargs="+", default=PARTITION_COUNTS
    )
    experiments.set_defaults(only=EXPERIMENTS)

    run = add_command("run", _run_job, "run one job and write its result as Parquet")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'list' shows"
    )
    run.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    return args.action(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), args
    )
