"""JSON Lines, CSV and Parquet exports, written by all tasks in parallel.

A completed export is published to ``<path>/current``, replacing the previous version.
External readers can use that directory; the readers in this module also accept the base path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestrata.functions.times import format_iso_timestamp
from pagestrata.schemas import DOCUMENT_COLUMNS, Columns, to_ddl
from pagestrata.sources.files import current_folder, exists, publishing
from pagestrata.workspace import observe_metrics

# Escape quotes by doubling them and preserve leading and trailing whitespace, per RFC 4180.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _export(rows: DataFrame, path: str, file_format: str, **options) -> int:
    rows, observation = observe_metrics(rows, rows=F.count("*"))
    with publishing(rows.sparkSession, path) as staging_dir:
        rows.write.format(file_format).options(**options).save(staging_dir)
    return observation.get["rows"]


def resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return ``<path>/current`` if it exists, otherwise ``path`` unchanged."""
    return current_folder(path) if exists(spark, current_folder(path)) else path


def write_parquet(rows: DataFrame, path: str) -> int:
    """Export Parquet files and return the number of rows."""
    return _export(rows, path, "parquet")


def write_json_lines(rows: DataFrame, path: str) -> int:
    """Export one UTF-8 JSON object per row, nulls included, and return the number of rows."""
    return _export(rows, path, "json", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a JSON Lines export, failing on malformed records."""
    return spark.read.json(
        resolve_export_path(spark, path), to_ddl(schema), mode="FAILFAST"
    )


def write_documents(documents: DataFrame, path: str) -> int:
    """Export the twelve document fields as JSON Lines, with ``scraped_at`` in ISO 8601 format."""
    export_df = documents.select(*DOCUMENT_COLUMNS).withColumn(
        "scraped_at", format_iso_timestamp("scraped_at")
    )
    return write_json_lines(export_df, path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, leaving ``scraped_at`` as a string."""
    return read_json_lines(spark, path, {**DOCUMENT_COLUMNS, "scraped_at": "string"})


def write_lines(lines_df: DataFrame, path: str) -> int:
    """Export the ``line_text`` column as text files."""
    return _export(lines_df.select("line_text"), path, "text")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files, directories or exports line by line into a ``line_text`` column."""
    resolved_paths = [resolve_export_path(spark, path) for path in paths]
    return spark.read.text(resolved_paths, lineSep="\n").toDF("line_text")


def write_csv(rows: DataFrame, path: str) -> int:
    """Export UTF-8 CSV with a header and return the number of rows."""
    return _export(rows, path, "csv", **_CSV_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a CSV export; empty strings are read as null."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_DIALECT)
    return reader.csv(resolve_export_path(spark, path), to_ddl(schema))
