"""Run pipeline stages over a corpus, checkpointing each so that an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.llm.corpus import TABLES
from pagestrata.session import BATCH_BYTES, BATCH_SETTING, limit_batches
from pagestrata.sources.exports import write_parquet
from pagestrata.sources.files import current_folder, exists

__all__ = [
    "BATCH_BYTES",
    "BATCH_SETTING",
    "Stage",
    "input_version",
    "limit_batches",
    "run_stages",
]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def input_version(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the corpus tables from their file paths, sizes and modification times."""
    table_paths = [f"{data_dir}/{name}.parquet" for name in TABLES]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(F.zeroifnull(fingerprint)))).first()[0]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run each stage on the saved output of the previous one and return all outputs by stage name.

    Each stage's Parquet output is committed atomically to ``output_dir``, and stages with existing
    output are skipped. The directory must therefore be specific to one input and one pipeline.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{output_dir}/{stage_number}_{name}"
        if not exists(spark, current_folder(path)):
            write_parquet(stage(spark, docs, data_dir), path)
        results[name] = docs = spark.read.parquet(current_folder(path))
    return results
