"""Tests for one-file-per-key exports on local and non-local file systems."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from pagestrata.sources.keyed_files import write_file_per_key
from pagestrata.sources.link_lists import write_link_files
from tests.support import exported_files


def _links(spark, url_expr: str = "string(id)"):
    return spark.range(600).selectExpr(
        "id % 200 list_id", "id", "'a' title", f"{url_expr} url"
    )


def _contents(directory: Path) -> list[tuple[str, bytes]]:
    return sorted(
        (file.parent.name, file.read_bytes()) for file in directory.rglob("part-*")
    )


def test_local_export_bypasses_spark_writer_and_checksum_files(spark, out):
    with mock.patch.object(DataFrameWriter, "text", side_effect=AssertionError):
        write_link_files(_links(spark), out, "list_id", "id")
    files = exported_files(out)
    export_dir = Path(out, "current")
    assert len(files) == 200
    partition_dirs = [file.parent for file in files]
    assert set(export_dir.rglob("*")) == {
        export_dir / "_SUCCESS",
        *files,
        *partition_dirs,
    }


def test_output_is_identical_across_file_systems(spark, tmp_path):
    keys = [None, "7", "../up", "é =:%#?*[]{}^'\"\\\t\x7f"]
    rows = [(key, f"{i} ß\n𝕂") for key in keys for i in range(5)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    lines_df = session.createDataFrame(rows, "name string, line string").coalesce(1)
    mount_key = "fs.viewfs.mounttable.keyed.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    write_file_per_key(lines_df, f"file:{tmp_path}/on disk%20", "name")
    write_file_per_key(lines_df, "viewfs://keyed/mounted/elsewhere", "name")
    local_contents = _contents(tmp_path / "on disk%20")
    assert len(local_contents) == len(keys) and local_contents == _contents(
        tmp_path / "elsewhere"
    )


def test_failed_export_preserves_previous_output(spark, out):
    write_link_files(_links(spark), out, "list_id", "id")
    previous_contents = _contents(Path(out))
    failing_df = _links(spark, "if(id < 599, 'b', raise_error('stopped'))")
    with pytest.raises(Exception, match="stopped"):
        write_link_files(failing_df, out, "list_id", "id")
    assert _contents(Path(out)) == previous_contents
