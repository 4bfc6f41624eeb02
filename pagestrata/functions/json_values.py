"""Cast parsed JSON values to declared types more strictly than Spark does by default.

Inputs are variants, which preserve the original JSON type. Numbers and timestamps can also be
passed as raw text, which is cheaper to parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?\z"


def as_string(value: str) -> Column:
    """Return a JSON string's value, or null for other types, which cannot be cast to binary."""
    return F.expr(f"cast(try_cast({value} AS binary) AS string)")


def as_boolean(value: str) -> Column:
    """Cast JSON ``true`` or ``false`` to a boolean; return null for any other value."""
    text = F.expr(value).cast("string")
    return F.when(
        text.isin("true", "false") & F.isnull(as_string(value)), text == "true"
    )


def as_number(value: str) -> Column:
    """Cast a JSON number or decimal string to a finite double; return null otherwise."""
    # A plain cast would also accept '1d', hexadecimal notation, NaN and Infinity.
    decimal_sql = f"regexp_extract(cast({value} AS string), r'^[0-9.eE+ -]++\\z', 0)"
    double_sql = f"try_cast({decimal_sql} AS double)"
    return F.expr(f"nullif(nullif({double_sql}, double('inf')), double('-inf'))")


def as_time(value: str) -> Column:
    """Parse an ISO timestamp string without a time zone; return null for any other value."""
    return F.regexp_extract(
        F.expr(value).cast("string"), _ISO_TIMESTAMP_PATTERN, 0
    ).try_cast("timestamp_ntz")


CONVERSIONS = {
    "string": as_string,
    "boolean": as_boolean,
    "double": as_number,
    "timestamp_ntz": as_time,
}


def json_kind(value: Column, raw_text: Column) -> Column:
    """Return the JSON type name, distinguishing integers from numbers with a fraction or exponent.

    A variant uses the same representation for ``1.0`` and integers wider than 64 bits, so
    ``raw_text`` is checked for these ambiguous numbers only.
    """
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "BIGINT", "integer")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(raw_text.rlike(r"^-?\d+$"), "integer")
        .otherwise("double")
    )
