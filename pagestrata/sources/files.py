"""Small-file I/O, staged publishing and manifests on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path, or None if ``path`` is not on the local file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def current_folder(path: str) -> str:
    """Return the directory of the latest version published under ``path``."""
    return f"{path}/current"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and promote it to ``<path>/current`` on success.

    Readers never see a partial write. The previous version is archived under ``<path>/_earlier``.
    """
    with temporary_folder(spark, f"{path}/_pending") as staging_dir:
        yield f"{staging_dir}/files"
        if exists(spark, current_folder(path)):
            archived_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
            rename(spark, current_folder(path), f"{path}/_earlier/{archived_at}")
        rename(spark, f"{staging_dir}/files", current_folder(path))


class Manifests:
    """A single-writer commit log of table or model state, stored as versioned JSON manifests.

    A version is committed once its file exists, so an interrupted job leaves the last one intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._number, self._latest = 0, {}

    def latest(self) -> dict:
        """Return the latest state, or an empty dict. Uses exponential search to avoid a listing."""
        version, step = self._number, 1
        while step:
            if exists(self.spark, self._file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._number:
            self._number = version
            self._latest = json.loads(read_text(self.spark, self._file(version)))
        return self._latest

    def commit(self, state: Mapping) -> None:
        """Commit the version after the last one seen; fail if another writer already has."""
        temp_path = f"{self.path}/_pending/{uuid.uuid4().hex}.json"
        write_text(self.spark, temp_path, json.dumps(state))
        rename(self.spark, temp_path, self._file(self._number + 1))
        self._number, self._latest = self._number + 1, dict(state)

    @contextmanager
    def staging(self) -> Iterator[tuple[str, Callable[[], str]]]:
        """Yield a staging path and a callback to promote it and return its final relative path."""
        with temporary_folder(self.spark, f"{self.path}/_pending") as staging_dir:

            def promote() -> str:
                relative_path = f"parts/{uuid.uuid4().hex}"
                rename(
                    self.spark, f"{staging_dir}/files", f"{self.path}/{relative_path}"
                )
                return relative_path

            yield f"{staging_dir}/files", promote

    def _file(self, number: int) -> str:
        return f"{self.path}/_{number:06d}.json"
