"""Edge-case tests for column expressions. The malformed JSON inputs are synthetic."""

from datetime import datetime
from urllib.parse import urljoin

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagestrata.functions import times, urls
from pagestrata.functions.labels import profile_label
from pagestrata.operators.cleaning import clean
from pagestrata.plans.lines import infer_feature_schema
from pagestrata.schemas import FEATURES
from pagestrata.sources.feature_lines import parse_lines
from pagestrata.sources.strict_json import with_array
from tests.odd_rows import table
from tests.support import Tables


def evaluate(spark, schema: str, rows: list[tuple], expression: Column) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def field_values(spark, data_type: str, literals) -> dict:
    rows = [(literal, f'{{"x": {literal}}}') for literal in literals]
    lines_df = spark.createDataFrame(rows, "written string, line_text string")
    as_text, as_variants = (
        dict(
            parse_lines(lines_df, {"x": data_type}, preserve_types)
            .select("written", "x")
            .collect()
        )
        for preserve_types in (False, True)
    )
    assert as_text == as_variants
    return as_text


def test_resolve_url_matches_urljoin(spark):
    bases = [
        "https://a.example/b/c/d?q=1",
        "http://a.example",
        "https://a.example:81/b/",
    ]
    relative = ["x", "./x/", "../x?y#z", "../../../x", "?p", "#f"]
    hrefs = ["/x%20Y", "//b.example/x", "ftp://c/x", *relative]
    pairs = [(base, href) for base in bases for href in hrefs]
    resolved = urls.resolve_url(F.col("base"), F.col("href"))
    assert evaluate(spark, "base string, href string", pairs, resolved) == [
        urljoin(*pair) for pair in pairs
    ]


def test_extracts_site_from_url(spark):
    sites = {
        "https://A.x/b://c/": "A.x",
        "a://b?c": "b?c",
        "://": "",
        "/a/b": None,
        None: None,
    }
    assert evaluate(spark, "url string", list(zip(sites)), urls.site()) == list(
        sites.values()
    )


def test_numeric_parsing(spark):
    valid = {
        "7": 7,
        "-0.5": -0.5,
        "1E2": 100,
        '" +7. "': 7,
        '".5e-1"': 0.05,
        str(10**40): 1e40,
    }
    invalid = [
        '"NaN"',
        '"Infinity"',
        "1e999",
        '"1,000"',
        '"1d"',
        '"0x1"',
        '"7\\n"',
        "true",
        "[1]",
    ]
    assert field_values(spark, "double", [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamp_parsing(spark):
    valid = {'"2025-03-09T02:30:00.5"': datetime(2025, 3, 9, 2, 30, 0, 500_000)}
    invalid = [
        '"2025-03-09"',
        '"2025-03-09 02:30:00"',
        '"2025-03-09T02:30:00+01:00"',
        "17",
    ]
    assert field_values(
        spark, "timestamp_ntz", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_rejects_nonstandard_json(spark):
    values = [
        "NaN",
        "-Infinity",
        "01",
        "1,",
        "'a'",
        '"a\tb"',
        "1} {",
        '1}], [{"y": 1',
        "/**/1",
    ]
    lines_df = spark.createDataFrame(
        [(f'{{"x": {value}}}',) for value in values], "line_text string"
    )
    assert (
        parse_lines(lines_df, {"x": "double"}).filter("document IS NOT NULL").isEmpty()
    )


def test_array_parsing_requires_single_well_formed_array(spark):
    sizes = {
        " [1, {}]\n": 2,
        "[]": 0,
        "[1],[2]": None,
        "[1]]": None,
        "null": None,
        "{}": None,
    }
    parsed_df = with_array(
        spark.createDataFrame(list(zip(sizes)), "text string"), "elements", "text"
    )
    assert dict(parsed_df.select("text", F.array_size("elements")).collect()) == sizes


def test_infers_integer_type_only_for_integer_literals(spark, tmp_path):
    line = f'{{"a": 1.0, "b": 1e2, "c": {"9" * 25}, "d": {"9" * 50}, "e": -0, "": 1}}'
    inputs = Tables.create(
        tmp_path, feature_lines=table("line_id line_text", (1, line))
    )
    json_types = dict(
        infer_feature_schema(spark, inputs.path).select("field", "json_kind").collect()
    )
    assert json_types == dict.fromkeys("ab", "double") | dict.fromkeys(
        [*"cde", ""], "integer"
    )


def test_formats_timestamp_as_iso_8601(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (0, 700, 500_000)
    ]
    formatted = evaluate(
        spark,
        "time timestamp_ntz",
        list(zip(timestamps)),
        times.format_iso_timestamp("time"),
    )
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]


def test_profile_label_boundary_values(spark):
    labels = {
        (10_001, 31, 99): "extensive",
        (10_000, 31, 0): "documented",
        (10_001, 30, 11): "infobox",
        (2_999, 9, 99): "short",
        (3_000, 9, 10): "general",
        (2_999, 10, 0): "general",
        (5_000, 20, 0): "general",
    }
    schema = "page_length_chars int, num_references int, num_infobox_rows int"
    assert evaluate(spark, schema, list(labels), profile_label()) == list(
        labels.values()
    )


def test_cleaning_casts_string_features_to_numeric(spark):
    lengths = ["101", "100", "NaN", "x", None]
    rows = [(length, "2", "many", None, "NaN", "-1.5") for length in lengths]
    documents_df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in FEATURES)
    )
    assert [row.features for row in clean(documents_df).collect()] == [
        [101, 2, 0, 0, 0, -1.5]
    ]
