"""Stream raw bytes from files of any size on any file system that Spark supports.

Spark's binaryFile source loads each file into a single value and rejects files over 2 GB. The text
source streams bytes unchanged. Hadoop's passthrough codec prevents it from decompressing or
splitting a file, so a single task receives all of the file's "lines" in order and can rejoin them.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# Config keys for the codec's file extension in Hadoop and in Spark's shaded Hadoop client.
_EXTENSION_CONFIG_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)
_SEARCH_STEP = 1 << 12


def read_raw_lines(
    spark: SparkSession, paths: Sequence[str], suffixes: Sequence[str]
) -> DataFrame:
    """Split files on line feeds into rows of ``path``, file ``size`` and binary ``line``.

    The codec is selected by suffix, so files that match none of ``suffixes`` are read as a single
    row. The text source skips a leading byte order mark.
    """

    def select_with_metadata(df: DataFrame, line: Column) -> DataFrame:
        return df.select("_metadata.file_path", "_metadata.file_size", line)

    def read_with_passthrough(suffix: str) -> DataFrame:
        text_df = (
            spark.read.option("io.compression.codecs", _PASSTHROUGH_CODEC)
            .options(**dict.fromkeys(_EXTENSION_CONFIG_KEYS, suffix))
            .text(list(paths), lineSep="\n", pathGlobFilter=f"*{suffix}")
        )
        return select_with_metadata(text_df, F.col("value").cast("binary"))

    unmatched_df = spark.read.format("binaryFile").load(list(paths))
    for suffix in suffixes:
        unmatched_df = unmatched_df.filter(
            ~F.col("_metadata.file_name").endswith(suffix)
        )
    lines_df = select_with_metadata(unmatched_df, F.col("content"))
    for suffix in suffixes:
        lines_df = lines_df.union(read_with_passthrough(suffix))
    return lines_df.toDF("path", "size", "line")


def _reassemble_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    current_path, remaining_bytes = None, 0
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        offsets = [0, *path_runs.run_ends.to_pylist()]
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), b"\n")
        for path, start_row, chunk in zip(
            path_runs.values.to_pylist(), offsets, chunks
        ):
            if path != current_path:
                current_path = path
                remaining_bytes = batch["size"][start_row].as_py()
            # The file size is the only way to detect whether there is a trailing line feed.
            data = (chunk.as_py() + b"\n")[:remaining_bytes]
            remaining_bytes -= len(data)
            yield path, data


def iter_file_streams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and byte chunks from a task's ``read_raw_lines`` batches."""
    for path, chunks in groupby(_reassemble_lines(batches), itemgetter(0)):
        yield path, map(itemgetter(1), chunks)


class ByteStreamReader:
    """A forward-only reader that accesses a stream by offset and buffers only unconsumed bytes."""

    def __init__(self, chunks: Iterable[bytes]):
        self.position = 0
        self._pieces = iter(chunks)
        self._held = bytearray()

    def read(self, offset: int, size: int) -> bytearray:
        """Return up to ``size`` bytes at ``offset``, which must not precede the current position."""
        offset -= self.position
        while (
            len(self._held) < offset + size
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return self._held[offset : offset + size]

    def advance(self, position: int) -> None:
        """Discard the bytes before ``position``, which must already have been read."""
        del self._held[: position - self.position]
        self.position = position

    def seek(self, pattern: re.Pattern[bytes], max_match_length: int) -> None:
        """Advance to the next match of at most ``max_match_length`` bytes, or to EOF if none."""
        while window := self.read(self.position, _SEARCH_STEP + max_match_length):
            if match := pattern.search(window):
                self.advance(self.position + match.start())
                return
            self.advance(self.position + min(len(window), _SEARCH_STEP))
