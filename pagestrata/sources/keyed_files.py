"""Write one text file per key, for exports that consist of many small files."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestrata.session import limit_batches
from pagestrata.sources.files import local_path, temporary_folder, write_text

# Hive-style partition directory names: the placeholder for nulls and the characters to escape.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _partition_dir_name(key: str, value: str | None) -> str:
    escape = partial(_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}")
    return f"{escape(key)}={escape(value or _DEFAULT_PARTITION_NAME)}"


def _write_files(
    folder: Path, drafts: Path, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically via a rename, so failed or duplicate task attempts are safe."""
    temp_path = drafts / uuid.uuid4().hex
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for value, lines in groupby(rows, itemgetter(0)):
        with temp_path.open("wb") as file:
            file.writelines(line + b"\n" for _, line in lines)
        partition_dir = folder / _partition_dir_name(key, value)
        partition_dir.mkdir(exist_ok=True)
        temp_path.replace(partition_dir / "part-00000.txt")
    yield from ()


def write_file_per_key(lines: DataFrame, folder: str, key: str) -> None:
    """Write the non-null column ``line`` to one file per key, in ``<folder>/<key>=<value>``.

    Rows with the same key must be contiguous within one partition, and ``folder`` must be new.

    On a local or mounted filesystem, tasks write the files directly. Without Hadoop's native
    library, Spark's writer spawns three ``chmod`` processes per key there, which dominates runtime.
    """
    spark = lines.sparkSession
    local_dir = local_path(spark, folder)
    if local_dir is None:
        lines.select(key, "line").write.option("maxRecordsPerFile", 0).partitionBy(
            key
        ).text(folder)
        return
    limit_batches(spark)
    encoded = lines.select(F.col(key).cast("string"), F.col("line").cast("binary"))
    with temporary_folder(spark, folder) as temp_dir:
        write = partial(
            _write_files, Path(local_dir), Path(local_path(spark, temp_dir)), key
        )
        encoded.mapInArrow(write, encoded.schema).write.format("noop").mode(
            "append"
        ).save()
    write_text(spark, f"{folder}/_SUCCESS", "")
