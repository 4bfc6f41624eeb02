"""Strict parsing of JSON Lines feature documents against an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagestrata.functions.json_values import CONVERSIONS
from pagestrata.operators.cleaning import clean, is_article
from pagestrata.schemas import NUMERIC_FEATURES, Columns
from pagestrata.sources.strict_json import with_object
from pagestrata.workspace import observe_metrics, write_scratch_table

ARTICLE_FIELDS = {"url": "string", "title": "string", **NUMERIC_FEATURES}


def is_blank() -> Column:
    """Check whether ``line_text`` is null, empty or only spaces."""
    return F.isnull("line_text") | (F.trim("line_text") == "")


def parse_lines(
    lines_df: DataFrame, schema: Columns, keep_kinds: bool = False
) -> DataFrame:
    """Add the typed ``schema`` columns and the parsed ``document``, all null for an invalid line.

    With ``keep_kinds``, every document field is a VARIANT, which distinguishes numbers from strings
    and JSON ``null`` from a missing field.
    """
    types_read_as_string = () if keep_kinds else ("double", "timestamp_ntz")
    raw_schema = {
        name: "string" if dtype in types_read_as_string else "variant"
        for name, dtype in schema.items()
    }
    typed_columns = (
        CONVERSIONS[dtype](f"document.{name}").alias(name)
        for name, dtype in schema.items()
    )
    parsed_df = with_object(lines_df, "document", "line_text", raw_schema)
    return parsed_df.select("*", F.inline(F.array(F.struct(*typed_columns))))


def load_articles(lines_df: DataFrame) -> tuple[DataFrame, dict]:
    """Parse and clean lines once into a shared scratch table, counting rows before and after."""
    documents_df, observation = observe_metrics(
        parse_lines(lines_df, ARTICLE_FIELDS).drop("line_text"),
        lines=F.count("*"),
        rows_before_cleaning=F.count("document"),
        rows_after_cleaning=F.count_if(is_article()),
    )
    return write_scratch_table(clean(documents_df).drop("document")), observation.get
