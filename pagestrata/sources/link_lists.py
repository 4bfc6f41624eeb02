"""Read and write link lists: JSON arrays of ``{"title", "url"}`` objects, one file per list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestrata.functions.json_values import as_string
from pagestrata.schemas import LINK_COLUMNS, to_ddl
from pagestrata.sources.exports import resolve_export_path
from pagestrata.sources.files import publishing
from pagestrata.sources.keyed_files import write_file_per_key
from pagestrata.sources.strict_json import with_array
from pagestrata.workspace import shuffle_partitions


def load_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files with the schema of the ``link_files`` table, plus ``file_path``."""
    files = spark.read.text(
        resolve_export_path(spark, path), wholetext=True, recursiveFileLookup=True
    )
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        F.col("value").alias("json_text"),
        "_metadata.file_path",
    )


def parse_link_files(files: DataFrame) -> DataFrame:
    """Add ``elements``, null unless ``json_text`` is exactly one complete JSON array."""
    return with_array(files, "elements", "json_text")


def file_links(parsed_files: DataFrame) -> DataFrame:
    """Explode each list into one row per link, with its 1-based ``link_pos``, title and URL."""
    elements = parsed_files.select(
        "file_id", "written_at", F.posexplode("elements").alias("index", "element")
    )
    link_pos = (F.col("index") + 1).alias("link_pos")
    fields = (
        as_string(f"variant_get(element, '$.{name}')").alias(name)
        for name in LINK_COLUMNS
    )
    return elements.select("file_id", "written_at", link_pos, *fields)


def _json_string(column: str) -> Column:
    json_array = F.to_json(F.array(column))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def write_link_files(
    links: DataFrame, path: str, id_col: str, position_col: str
) -> None:
    """Export each list as one indented JSON array, in the directory ``<id_col>=<id>``.

    A row with a null ``position_col`` is a placeholder that ensures its list is written, as ``[]``
    if it has no links. Links are serialized row by row, so a full list is never held in memory.
    """
    spark = links.sparkSession
    window = Window.partitionBy(id_col).orderBy(position_col)
    fields = [
        F.concat(F.lit(f'    "{name}": '), _json_string(name)) for name in LINK_COLUMNS
    ]
    prefix = F.when(F.isnull("before"), "[\n  {\n").otherwise("  {\n")
    suffix = F.when(F.isnull("after"), "\n  }\n]").otherwise("\n  },")
    element = F.concat(prefix, F.concat_ws(",\n", *fields), suffix)
    # An explicit partition count stops AQE from coalescing many short lists into one slow task.
    lines = (
        links.repartition(shuffle_partitions(spark), id_col)
        .withColumn("before", F.lag(position_col).over(window))
        .withColumn("after", F.lead(position_col).over(window))
        .filter(F.isnotnull(position_col) | F.isnull("after"))
        .sortWithinPartitions(id_col, position_col)
        .select(
            id_col,
            F.when(F.isnull(position_col), "[]").otherwise(element).alias("line"),
        )
    )
    with publishing(spark, path) as folder:
        write_file_per_key(lines, folder, id_col)


def read_link_lists(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Read exported link files as one row per list, with its numeric ID and a ``links`` array."""
    list_id = F.regexp_extract("file_path", "=([^=/]+)/[^/]+$", 1).cast("bigint")
    links = F.from_json(
        "json_text", f"array<struct<{to_ddl(LINK_COLUMNS)}>>", {"mode": "FAILFAST"}
    )
    return load_link_files(spark, path).select(
        list_id.alias(id_col), links.alias("links")
    )
