"""Jobs that read, inspect and clean exported JSON lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestrata.functions.json_values import as_string, json_kind
from pagestrata.operators.cleaning import is_article
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.schemas import FEATURES, NUMERIC_FEATURES
from pagestrata.sources.exports import write_json_lines
from pagestrata.sources.feature_lines import (
    ARTICLE_FIELDS,
    is_blank,
    load_articles,
    parse_lines,
)
from pagestrata.sources.reports import write_report
from pagestrata.sources.strict_json import with_object
from pagestrata.sources.tables import read_table
from pagestrata.workspace import checkpoint, checkpoint_with_metrics, output_folder

LINE_FIELDS = {
    "title": "string",
    "url": "string",
    "url_hash": "string",
    "scraped_at": "timestamp_ntz",
    "first_paragraph": "string",
    "has_infobox": "boolean",
    **NUMERIC_FEATURES,
}


def _read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "feature_lines"), "line_id"
    )


def load_feature_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse JSON lines into typed feature documents, copying malformed lines to ``broken_lines``.

    Blank lines are skipped. A line that is not exactly one JSON object keeps its raw text in
    ``bad_line``. A type mismatch nulls only that field, and numeric strings are cast to numbers.
    """
    out_dir = output_folder(spark, out_dir)
    is_valid = F.isnotnull("document")
    parsed = parse_lines(
        _read_feature_lines(spark, data_dir).filter(~is_blank()), LINE_FIELDS
    )
    bad_line = F.when(~is_valid, F.col("line_text")).alias("bad_line")
    documents = parsed.select(
        "line_id", is_valid.alias("valid"), bad_line, *LINE_FIELDS
    )
    documents, metrics = checkpoint_with_metrics(
        documents, documents_loaded=F.count_if("valid")
    )
    malformed_lines = documents.filter("NOT valid").select("line_id", "bad_line")
    malformed_count = write_json_lines(malformed_lines, f"{out_dir}/broken_lines")
    write_report(spark, out_dir, "load", {**metrics, "invalid_lines": malformed_count})
    return documents


def infer_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types observed for each field and infer the field's type.

    Returns one row per field and JSON type. Nulls do not affect ``inferred_type``; a mix of
    integers and doubles widens to 'double', and any other mix falls back to 'string'.
    """
    documents = with_object(
        _read_feature_lines(spark, data_dir), "document", "line_text"
    )
    entries = F.posexplode_outer("document").alias("index", "field", "value")
    fields = documents.filter(F.isnotnull("document")).select("line_text", entries)
    raw_value = F.from_json("line_text", "map<string, string>")[F.col("field")]
    json_type = json_kind(F.col("value"), raw_value).alias("json_kind")
    # Each document has exactly one row with index 0 or null, so these sum to the document count.
    first_row_count = F.count_if(F.zeroifnull("index") == 0).alias("openings")
    type_counts = checkpoint(
        fields.groupBy("field", json_type).agg(
            F.count("*").alias("lines"), first_row_count
        )
    )

    window = Window.partitionBy("field")
    missing_count = type_counts.agg(F.sum("openings")).scalar() - F.sum("lines").over(
        window
    )
    observed_types = F.sort_array(
        F.array_remove(F.collect_set("json_kind").over(window), "null")
    )
    inferred_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["double", "integer"]), "double")
        .otherwise("string")
    )
    summary_cols = {"lines_without": missing_count, "inferred_type": inferred_type}
    return (
        type_counts.filter(F.isnotnull("field"))
        .withColumns(summary_cols)
        .drop("openings")
    )


def clean_feature_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast exported features to numbers, fill nulls with 0 and drop nearly empty articles.

    Duplicate lines are kept. Row counts before and after cleaning are written to ``cleaning.json``.
    """
    articles, counts = load_articles(
        _read_feature_lines(spark, data_dir).drop("file_name")
    )
    write_report(spark, output_folder(spark, out_dir), "cleaning", counts)
    return articles.select("line_id", *ARTICLE_FIELDS)


def _classify_value(feature: str) -> Column:
    value = f"document.{feature}"
    return (
        F.when(
            F.isnotnull(feature),
            F.nvl2(as_string(value), F.lit("from_text"), F.lit("number")),
        )
        .when(F.isnull(value) | F.is_variant_null(value), "missing")
        .otherwise("unusable")
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped and values changed by cleaning, per export file.

    Each line is classified as 'blank', 'broken', 'too_short' or 'kept'. The value counts cover the
    six features of the kept lines.
    """
    line_status = (
        F.when(is_blank(), "blank")
        .when(F.isnull("document"), "broken")
        .when(is_article(), "kept")
        .otherwise("too_short")
    )
    lines = parse_lines(
        _read_feature_lines(spark, data_dir), NUMERIC_FEATURES, keep_kinds=True
    )
    value_statuses = F.when(
        F.col("fate") == "kept", F.array(*map(_classify_value, FEATURES))
    )
    line_counts = [
        F.count_if(F.col("fate") == name).alias(name)
        for name in ("blank", "broken", "too_short", "kept")
    ]
    value_counts = [
        F.sum(len(FEATURES) - F.array_size(F.array_remove("values", name))).alias(
            f"values_{name}"
        )
        for name in ("from_text", "missing", "unusable")
    ]
    by_file = (
        lines.withColumn("fate", line_status)
        .withColumn("values", value_statuses)
        .groupBy("file_name")
    )
    return by_file.agg(F.count("*").alias("lines"), *line_counts, *value_counts).fillna(
        0
    )
