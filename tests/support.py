"""Test helpers for creating input tables and comparing results with expected rows."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from pagestrata.schemas import TABLES
from pagestrata.sources import files

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


class Tables:
    """A folder of Parquet input tables."""

    def __init__(self, folder: Path | str):
        self.path = str(folder)

    @classmethod
    def create(cls, folder: Path, **tables: Iterable[Mapping]) -> "Tables":
        """Write the given tables and create the rest empty; missing fields default to null."""
        instance = cls(folder)
        for name in TABLES:
            instance.add(name, tables.get(name, []))
        return instance

    def add(self, name: str, rows: Iterable[Mapping]) -> None:
        """Append rows to a table as a new Parquet part file."""
        folder = Path(self.path, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        )
        file = folder / f"part-{len(list(folder.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file)

    def rows(self, name: str) -> list[dict]:
        """Read all rows of a table as dicts."""
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        """Run a DuckDB statement with the tables registered as views."""
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.register(name, pq.read_table(f"{self.path}/{name}.parquet"))
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of plain Python dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def only(row: Mapping, *columns: str) -> dict:
    """Select columns from a row, in the given order."""
    return {name: row[name] for name in columns}


def site_of(url: str | None) -> str | None:
    """Extract the host (the text between the scheme and the path) from a URL."""
    return url.partition("://")[2].partition("/")[0] if url and "://" in url else None


def report(out_dir: Path | str, name: str) -> dict:
    """Read a job's JSON report."""
    return json.loads(Path(out_dir, f"{name}.json").read_text())


def exported_files(path: Path | str) -> list[Path]:
    """List the current data files of an export."""
    return sorted(Path(path, "current").rglob("part-*"))


def exported_text(path: Path | str) -> str:
    """Return the concatenated raw text of an export's data files."""
    return "".join(file.read_bytes().decode() for file in exported_files(path))


def exported_objects(path: Path | str) -> list[dict]:
    """Read a JSON Lines export without Spark."""
    return [json.loads(line) for line in exported_text(path).split("\n") if line]


@contextmanager
def stopping_at(marker: str) -> Iterator[None]:
    """Fail the write matching ``marker`` just before it commits, and expect the block to raise."""
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if marker in target:
            raise RuntimeError("stopped on purpose")
        original_rename(spark, source, target)

    with mock.patch.object(files, "rename", rename_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _close(
            [*actual.values()], [*expected.values()]
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, with a tolerance for doubles; column order must match."""
    exact_cols = [name for name, dtype in df.dtypes if "double" not in dtype]
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]

    def sort_key(row: Mapping) -> tuple:
        return [repr(row[name]) for name in exact_cols], [
            row[name] or 0 for name in double_cols
        ]

    actual = sorted(collect_records(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected)
