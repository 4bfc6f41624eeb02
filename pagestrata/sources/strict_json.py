"""Strict JSON parsing with built-in expressions: the input must be exactly one complete value.

Spark's JSON parser ignores trailing content, accepts a single object as an array and returns
partial results for malformed input. To detect these cases, the input is wrapped in an array with a
sentinel as the second element. Finding the sentinel there proves the input held exactly one value.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.operators.costly import with_non_inlined_column
from pagestrata.schemas import Columns, to_ddl

_SENTINEL = f"s{uuid.uuid4().hex[:12]}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _with_parsed_json(
    df: DataFrame,
    name: str,
    json_col: str,
    data_type: str,
    sentinel_json: str,
    sentinel_check: str,
) -> DataFrame:
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f",{sentinel_json}]}}")
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL} array<{data_type}>, damage string", _OPTIONS
    )
    first, second = (f"get({name}.{_SENTINEL}, {index})" for index in (0, 1))
    value = F.expr(
        f"if({name}.damage IS NULL AND {sentinel_check.format(second)}, {first}, NULL)"
    )
    return with_non_inlined_column(
        with_non_inlined_column(df, name, parsed), name, value
    )


def with_object(
    df: DataFrame, name: str, json_col: str, fields: Columns | None = None
) -> DataFrame:
    """Parse a JSON object into column ``name``; any other input yields null.

    The result is a struct of ``fields`` if given, otherwise a map of all fields as variants.
    """
    data_type = (
        f"struct<{to_ddl(fields)}, {_SENTINEL} int>"
        if fields
        else "map<string, variant>"
    )
    sentinel_check = f"{{}}['{_SENTINEL}'] IS NOT NULL"
    return _with_parsed_json(
        df, name, json_col, data_type, f'{{"{_SENTINEL}":0}}', sentinel_check
    )


def with_array(df: DataFrame, name: str, json_col: str) -> DataFrame:
    """Parse a JSON array into column ``name`` as variants; any other input yields null."""
    sentinel_check = f"cast(get({{}}, 0) AS string) = '{_SENTINEL}'"
    return _with_parsed_json(
        df, name, json_col, "array<variant>", f'["{_SENTINEL}"]', sentinel_check
    )
