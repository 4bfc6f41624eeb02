"""Pipeline that builds a sharded training mixture from raw documents.

Each stage reads the previous stage's full output and is written to Parquet before the next starts,
so losing an executor only recomputes part of one stage. Every stage preserves all input columns,
regardless of their names, and returns an empty result for empty input. Stages that run Python
code set the session's Arrow batch size limit if it is not already configured.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagestrata.llm.corpus import read_corpus
from pagestrata.llm.decontamination import drop_contaminated
from pagestrata.llm.language import drop_unidentified, fit_language_model
from pagestrata.llm.mixing import mix_documents
from pagestrata.llm.near_duplicates import drop_near_duplicates
from pagestrata.llm.sharding import assign_shards, write_shards
from pagestrata.llm.stages import input_version, limit_batches, run_stages
from pagestrata.session import session_builder
from pagestrata.sources.files import publishing
from pagestrata.sources.reports import write_report
from pagestrata.workspace import scratch_folder, write_scratch_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A null lang is filled with the prediction. Duplicate rows are all kept or all dropped.
    """
    limit_batches(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to the lowest doc_id in each near-duplicate group, with one row per doc_id.

    Rows with no words or a null doc_id are not grouped and are kept.
    """
    limit_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an exact or edited copy of a benchmark item; keep null texts."""
    limit_batches(spark)
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target source, language and topic proportions.

    A null source or language is treated as its own category. Rows with no words are dropped.
    """
    limit_batches(spark)
    return mix_documents(docs).filter("selected").select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` column; rows with the same id, or null ids, share a shard."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", sample_mixture),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        *_, docs = run_stages(spark, upstream_stages, sf_dir, scratch_dir).values()
        return write_scratch_table(final_stage(spark, docs, sf_dir))


def build_shards(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Publish the mixture as ``shards`` and report the row count after each stage.

    Stage outputs are persisted in ``out_dir``. If the input is unchanged, a rerun resumes after
    the last completed stage; use a new ``out_dir`` after changing a stage's code.
    """
    version = input_version(spark, data_dir)
    stage_outputs = run_stages(spark, STAGES, data_dir, f"{out_dir}/stages/{version}")
    *_, sharded_df = stage_outputs.values()
    with publishing(spark, f"{out_dir}/shards") as shards_dir:
        write_shards(sharded_df, shards_dir)
    tables = {"documents": read_corpus(spark, data_dir), **stage_outputs}
    row_counts = {name: table.count() for name, table in tables.items()}
    write_report(
        spark, out_dir, "shards", {"input_version": version, "rows": row_counts}
    )
    return row_counts


def main(arguments: Sequence[str] | None = None) -> None:
    """Build shards from a folder of input tables and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder for the stages and the shards"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    for name, row_count in build_shards(spark, args.data, args.out).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
